"""Updates of single rows of any warehouse table, applied in order, each with the images of its row.

An update names its row by the key then held, and a changed key follows into every row that refers to it.  So what an
update finds depends on those before it.  All are decided together, in rounds over the rows that updates name:

1. an update whose key fits no row, or several, or whose new key is taken, is refused if none before it can help;
2. others touch their row, the keys that they leave and take, and the parents that their row names;
3. an update is ready once no open update before it changes any of these, nor reads what it is to change itself;
4. ready updates don't affect each other, so all are judged and applied at once, with what follows from them.

Updates of plain values, which are no keys, references or wearers, decide nothing for others.  So any number of them
may be ready for one row, and each sees the values set before it.  Rounds follow the longest chain of changed keys and
references that hang on each other, not the number of updates, nor how many name one row.  Rows that no update names
are only brought up to date at the end, by following each changed key to the last.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxyard.functions.text import slot_key
from boxyard.operators.chains import follow_to_end, next_moves
from boxyard.operators.propagation import rename_column
from boxyard.operators.relational import with_global_index
from boxyard.plans.statements import typed_value
from boxyard.plans.warehouse import FOREIGN_KEYS, NULLABLE, row_key
from boxyard.session import new_run_folder
from boxyard.sources.schema import SCHEMAS, WAREHOUSE
from boxyard.sources.snapshot import stored, write_and_reload
from boxyard.sources.tables import load, table_path

BAD_SETS, NO_ROW, SEVERAL_ROWS, TAKEN, NO_PARENT = "bad_sets", "no_row", "several_rows", "taken", "no_parent"
PARENTS = ("worker", "box", "product", "slot")
WEARER = SCHEMAS["box"].fieldNames().index("wearer")
SHELF, RACK = (SCHEMAS["box_storage"].fieldNames().index(c) for c in ("shelf", "rack"))
# Per table, the parent that each reference names and the positions of its columns.
REFERENCES = {t: [(parent, [SCHEMAS[t].fieldNames().index(c) for c in cols]) for child, cols, parent, _, _ in FOREIGN_KEYS if child == t]
              for t in WAREHOUSE}
# Per table, the positions of keys and references; the other columns hold plain values.
LINKS = {t: sorted({0, *([1] if t == "slot" else []), *(i for _, at in REFERENCES[t] for i in at)}) for t in WAREHOUSE}
WIDTH = max(len(SCHEMAS[t]) for t in WAREHOUSE)


def _per_table(value: Callable[[str], Column | None], table: str = "table_name") -> Column:
    known = [(t, value(t)) for t in WAREHOUSE]
    return reduce(lambda chain, x: chain.when(F.col(table) == x[0], x[1]), [k for k in known if k[1] is not None], F.when(F.lit(False), None))


def _text_of(cells: Column, positions: list[int]) -> Column:
    """A key or reference as text, NULL if any part is."""
    parts = [F.get(cells, F.lit(i)) for i in positions]
    return reduce(lambda a, b: F.concat(a, F.lit(":"), b), parts)


def _key_of(cells: Column) -> Column:
    return _per_table(lambda t: _text_of(cells, [0, 1] if t == "slot" else [0]))


def _references(cells: Column) -> Column:
    """The parents that a row names, with the position of the (first) column that does."""
    def named(t):
        if REFERENCES[t]:
            return F.array(*[F.struct(F.lit(p).alias("parent"), _text_of(cells, at).alias("key"), F.lit(at[0]).alias("at")) for p, at in REFERENCES[t]])
    return F.filter(_per_table(named), lambda r: r["key"].isNotNull())


def judge_sets(updates: DataFrame) -> DataFrame:
    """Add ``changes``, a map from position to new text, NULL where the sets can't hold whatever the tables hold."""
    def change(entry):
        def cell(t, i):
            value = typed_value(t, i, entry["new_value"]).cast("string")
            fine = value.isNotNull()
            if (t, SCHEMAS[t].fieldNames()[i]) in NULLABLE:
                fine = fine | entry["new_value"].isNull()
            return F.struct(F.lit(i).alias("at"), value.alias("value"), fine.alias("fine"))
        return _per_table(lambda t: reduce(lambda chain, i: chain.when(entry["column_name"] == SCHEMAS[t].fieldNames()[i], cell(t, i)),
                                           range(len(SCHEMAS[t])), F.when(F.lit(False), None)))

    judged = updates.withColumn("_set", F.transform("sets", change))
    fine = ((F.size("_set") > 0) & F.forall("_set", lambda s: F.coalesce(s["fine"], F.lit(False)))
            & (F.size(F.array_distinct(F.transform("_set", lambda s: s["at"]))) == F.size("_set")))
    # Of repeated positions only the first is taken, as a map can't hold both; such sets are refused anyway.
    once = F.filter("_set", lambda s, i: F.array_position(F.transform(F.col("_set"), lambda x: x["at"]), s["at"]) == i + 1)
    entries = F.transform(once, lambda s: F.struct(s["at"], s["value"]))
    return judged.withColumn("changes", F.when(fine, F.map_from_entries(entries))).drop("_set")


def _changed(cells: Column) -> Column:
    return F.transform(cells, lambda c, i: F.when(F.map_contains_key("changes", i), F.element_at("changes", i)).otherwise(c))


def _sets(*positions: int) -> Column:
    return reduce(lambda a, b: a | b, [F.map_contains_key("changes", F.lit(i)) for i in positions])


def _sets_links() -> Column:
    """Whether an update sets a key or a reference."""
    return _per_table(lambda t: _sets(*LINKS[t]))


def _with_target(updates: DataFrame) -> DataFrame:
    """Add ``target``, the key that an update gives its row, NULL if it leaves the key."""
    own = F.when(F.col("table_name") == "slot", F.split("row_key", ":")).otherwise(F.array("row_key"))
    target = _key_of(_changed(own))
    return updates.withColumn("target", F.when(target != F.col("row_key"), target))


def _named_keys(updates: DataFrame) -> DataFrame:
    """(parent, key) of all keys that updates name; cheese and storage rows go by the key of their box."""
    home = F.when(F.col("table_name").isin(*PARENTS), F.col("table_name")).otherwise("box")
    blank = _changed(F.array_repeat(F.lit(None).cast("string"), WIDTH))
    own = F.array(*[F.struct(home.alias("parent"), F.col(c).alias("key"), F.lit(0).alias("at")) for c in ("row_key", "target")])
    named = F.explode(F.concat(own, F.coalesce(_references(blank), F.array().cast("array<struct<parent:string,key:string,at:int>>"))))
    return updates.select(named.alias("n")).select("n.parent", "n.key").where("key IS NOT NULL").distinct()


def _touch(kind: str, key: Column, write: Column | bool) -> Column:
    return F.struct(F.concat(F.lit(kind + " "), key).alias("token"), (write if isinstance(write, Column) else F.lit(write)).alias("write"))


def _with_hope(open_: DataFrame, rows: DataFrame) -> DataFrame:
    """The updates that may succeed: their key fits one row and what they turn it into is free, or open ones before them may see to it."""
    of_box = F.when(F.col("table_name") == "box", F.array(F.lit("box_product"), F.lit("box_storage")))
    followers = open_.where(F.col("target").isNotNull() | F.col("wears")).select("at", F.explode(of_box).alias("table_name"), "row_key", "target")
    moves = open_.where("target IS NOT NULL").select("at", "table_name", "row_key", "target").unionByName(followers)
    # How many rows a key has now, the first open update that may bring it one, and the first that may take one away.
    gains = moves.select("table_name", F.col("target").alias("key"), F.col("at").alias("gains"))
    losses = moves.select("table_name", F.col("row_key").alias("key"), F.col("at").alias("loses"))
    keys = rows.select("table_name", "key", F.lit(1).alias("held")).unionByName(gains, True).unionByName(losses, True).where("key IS NOT NULL").groupBy(
        "table_name", "key").agg(F.count("held").alias("held"), F.min("gains").alias("gains"), F.min("loses").alias("loses"))
    own = keys.select("table_name", F.col("key").alias("row_key"), "held", F.least("gains", F.when(F.col("table_name").isin("box_product", "box_storage"), F.col("loses"))).alias("helped"))
    aim = keys.where("held > 0").select("table_name", F.col("key").alias("target"), F.lit(True).alias("taken"), "loses")
    found = open_.join(own, ["table_name", "row_key"], "left").join(aim, ["table_name", "target"], "left")
    free = F.col("taken").isNull() | (F.col("loses") < F.col("at"))
    return found.where(((F.col("held") == 1) & F.coalesce(free, F.lit(False))) | ((F.col("held") != 1) & (F.col("helped") < F.col("at")))).select(open_.columns)


def _own_touches(open_: DataFrame) -> DataFrame:
    """What updates touch by their text alone."""
    table, key, target = F.col("table_name"), F.col("row_key"), F.col("target")
    is_parent = table.isin(*PARENTS)
    home = F.when(is_parent, table).otherwise("box")
    touches = F.array(
        _touch("row", F.concat_ws(" ", table, key), _sets_links()), _touch("row", F.concat(table, F.lit(" "), target), True),
        _touch("parent", F.concat_ws(" ", home, key), is_parent & target.isNotNull()), _touch("parent", F.concat(home, F.lit(" "), target), is_parent),
        _touch("row", F.when(F.col("wears"), F.concat(F.lit("box_storage "), key)), True))
    return open_.select("at", F.explode(touches).alias("t"))


def _row_touches(open_: DataFrame, rows: DataFrame) -> DataFrame:
    """What updates touch through the rows they find: those they name, and what a newly worn box has in storage."""
    named = open_.select("at", "table_name", F.col("row_key").alias("key"), "changes")
    freed = open_.where("wears").select("at", F.lit("box_storage").alias("table_name"), F.col("row_key").alias("key"), F.lit(None).alias("changes"))
    found = named.unionByName(freed).join(rows, ["table_name", "key"]).withColumn(
        "new", F.when(F.col("changes").isNotNull(), _changed(F.col("cells"))))
    parents = F.transform(F.concat(_references(F.col("cells")), F.coalesce(_references(F.col("new")), F.array().cast("array<struct<parent:string,key:string,at:int>>"))),
                          lambda r: _touch("parent", F.concat_ws(" ", r["parent"], r["key"]), False))
    stored, moves = F.col("table_name") == "box_storage", F.col("changes").isNull() | _sets(SHELF, RACK)
    places = F.array(*[_touch("place", F.when(stored & moves, _text_of(F.col(c), [SHELF, RACK])), True) for c in ("cells", "new")])
    return found.select("at", F.explode(F.concat(F.coalesce(parents, F.array().cast("array<struct<token:string,write:boolean>>")), places)).alias("t"))


def _waiting(open_: DataFrame, rows: DataFrame) -> DataFrame:
    """(at) of the updates that an earlier open one may still affect."""
    touches = _own_touches(open_).unionByName(_row_touches(open_, rows)).select("at", "t.*").where("token IS NOT NULL").distinct()
    touches = stored(touches, "update_steps")
    first = touches.groupBy("token").agg(F.min("at").alias("first"), F.min(F.when(F.col("write"), F.col("at"))).alias("written")).where("written IS NOT NULL")
    late = (F.col("written") < F.col("at")) | (F.col("write") & (F.col("first") < F.col("at")))
    waits = stored(touches.join(first, "token").where(late).select("at").distinct(), "update_steps")
    # A waiting update that sets only the shelf or only the rack may end up anywhere along it.
    halves = open_.where((F.col("table_name") == "box_storage") & (_sets(SHELF) != _sets(RACK))).join(waits, "at")
    along = halves.select("at", F.when(_sets(SHELF), F.lit(0)).otherwise(1).alias("part"), F.coalesce(
        F.element_at("changes", F.lit(SHELF)), F.element_at("changes", F.lit(RACK))).alias("value")).groupBy("part", "value").agg(F.min("at").alias("first"))
    slots = touches.where(F.col("token").startswith("place ") | (F.col("token").startswith("parent slot ") & F.col("write")))
    slots = slots.select("at", F.posexplode(F.split(F.regexp_extract("token", r"([0-9-]+:[0-9-]+)$", 1), ":")).alias("part", "value"))
    return waits.unionByName(slots.join(along, ["part", "value"]).where("first < at").select("at")).distinct()


def _judge(ready: DataFrame, rows: DataFrame, rest: DataFrame) -> DataFrame:
    """Ready updates with the row they find, its images, and why they are refused, if they are.

    ``rest`` counts the (kind, key) of slots, and of places in storage, that belong to rows outside ``rows``.
    """
    found = ready.join(rows.select("table_name", F.col("key").alias("row_key"), "rid", "cells"), ["table_name", "row_key"], "left").groupBy("at").agg(
        F.count("rid").alias("n"), F.first("rid").alias("rid"), F.first("cells").alias("old_row"))
    # Of several updates of one row, those that aren't refused set plain values only, and each sees those set before it.
    before = Window.partitionBy("table_name", "row_key").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    values = [F.when(~_sets_links(), F.element_at("changes", F.lit(i))) for i in range(WIDTH)]
    seen = ready.join(found, "at").withColumn("_seen", F.array(*[F.last(v, ignorenulls=True).over(before) for v in values]))
    seen = seen.withColumn("old_row", F.when(F.col("n") == 1, F.transform("old_row", lambda c, i: F.coalesce(F.get("_seen", i), c)))).drop("_seen")
    found = stored(seen.withColumn("new_row", _changed(F.col("old_row"))), "update_steps")
    place = lambda c: _text_of(F.col(c), [SHELF, RACK])
    sets_place = (F.col("table_name") == "box_storage") & _sets(SHELF, RACK)
    claims = found.where("n = 1").select("at", F.explode(F.array(
        F.struct(F.col("table_name").alias("kind"), F.col("target").alias("key"), F.lit(0).alias("own")),
        F.struct(F.lit("place").alias("kind"), F.when(sets_place, place("new_row")).alias("key"), (place("old_row") == place("new_row")).cast("int").alias("own")),
    )).alias("c")).select("at", "c.*").where("key IS NOT NULL")
    named = found.where("n = 1").select("at", "changes", F.explode(_references(F.col("new_row"))).alias("r")).where(
        F.map_contains_key("changes", F.col("r.at")) | ((F.col("r.parent") == "slot") & _sets(RACK))).select(
        "at", F.col("r.parent").alias("kind"), F.col("r.key").alias("key"))
    held = rows.select(F.col("table_name").alias("kind"), "key", F.lit(1).alias("held")).unionByName(
        rows.where("table_name = 'box_storage'").select(F.lit("place").alias("kind"), place("cells").alias("key"), F.lit(1).alias("held")))
    # What an update takes may be held by no more rows than its own; what it names must be held by some.
    asked = claims.unionByName(named.withColumn("own", F.lit(None).cast("int")))
    held = held.unionByName(rest).join(asked.select("kind", "key").distinct(), ["kind", "key"], "left_semi")
    held = asked.join(held.groupBy("kind", "key").agg(F.sum("held").alias("held")), ["kind", "key"], "left")
    failed = held.groupBy("at").agg(F.max(F.col("held") > F.col("own")).alias("taken"), F.max(F.col("own").isNull() & F.col("held").isNull()).alias("orphan"))
    reason = F.when(F.col("n") == 0, NO_ROW).when(F.col("n") > 1, SEVERAL_ROWS).when(F.col("taken"), TAKEN).when(F.col("orphan"), NO_PARENT)
    return found.join(failed, "at", "left").withColumn("reason", reason).drop("taken", "orphan", "n")


def _apply(rows: DataFrame, done: DataFrame) -> DataFrame:
    """The rows after accepted updates that don't affect each other; of several for one row, the last tells its values."""
    freed = done.where((F.col("table_name") == "box") & F.get("old_row", F.lit(WEARER)).isNull() & F.get("new_row", F.lit(WEARER)).isNotNull())
    freed = freed.select(F.lit("box_storage").alias("table_name"), F.col("row_key").alias("key"))
    rows = rows.join(freed, ["table_name", "key"], "left_anti").join(done.groupBy("rid").agg(F.max_by("new_row", "at").alias("new_row")), "rid", "left")
    rows = rows.select("table_name", "rid", F.coalesce("new_row", "cells").alias("cells"))
    moved = done.where(F.col("target").isNotNull() & F.col("table_name").isin(*PARENTS)).select(
        F.col("table_name").alias("parent"), F.col("row_key").alias("key"), "target")
    followed = (rows.select("rid", F.explode(_references(F.col("cells"))).alias("r")).select("rid", "r.*").join(moved, ["parent", "key"])
                .select("rid", F.posexplode(F.when(F.col("parent") == "slot", F.split("target", ":")).otherwise(F.array("target"))).alias("i", "text"), "at")
                .groupBy("rid").agg(F.map_from_entries(F.collect_list(F.struct(F.col("at") + F.col("i"), "text"))).alias("changes")))
    out = rows.join(followed, "rid", "left").select("table_name", "rid", F.when(F.col("changes").isNotNull(), _changed(F.col("cells"))).otherwise(F.col("cells")).alias("cells"))
    return stored(out.withColumn("key", _key_of(F.col("cells"))), "update_steps")


def _cells(table: str) -> Column:
    return F.array(*[F.col(c).cast("string") for c in SCHEMAS[table].fieldNames()])


def _split_tables(tables, named: DataFrame, run: str) -> dict[str, DataFrame]:
    """The distinct rows of each table, with ``named`` telling whether an update may find or need them by a key."""
    spark, out = named.sparkSession, {}
    for t in WAREHOUSE:
        rows = tables[t].select(*SCHEMAS[t].fieldNames()).distinct()
        keys = {"key": (row_key(t), t if t in PARENTS else "box")}
        if t == "box_storage":
            keys["place"] = (slot_key(F.col("shelf"), F.col("rack")), "slot")
        for name, (key, parent) in keys.items():
            rows = rows.withColumn(f"_{name}", key).join(
                named.where(F.col("parent") == parent).select(F.col("key").alias(f"_{name}"), F.lit(True).alias(f"_by_{name}")), f"_{name}", "left")
        flag = reduce(lambda a, b: a | b, [F.col(f"_by_{n}").isNotNull() for n in keys])
        out[t] = write_and_reload(spark, rows.select(*SCHEMAS[t].fieldNames(), flag.alias("named")), os.path.join(run, "split", t))
    return out


def decide_updates(updates: DataFrame, split: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Decisions on good updates, and the ``named`` rows of ``split`` after them.

    ``updates`` comes from :func:`judge_sets` and has ``at``, its place in the order.
    """
    rows = reduce(DataFrame.unionByName, [d.where("named").select(F.lit(t).alias("table_name"), _cells(t).alias("cells")) for t, d in split.items()])
    rows = stored(rows.withColumn("rid", F.monotonically_increasing_id()).withColumn("key", _key_of(F.col("cells"))), "update_steps")
    rest = reduce(DataFrame.unionByName, [split[t].where("NOT named").select(F.lit(kind).alias("kind"), slot_key(F.col("shelf"), F.col("rack")).alias("key"), F.lit(1).alias("held"))
                                          for t, kind in (("slot", "slot"), ("box_storage", "place"))])
    wears = (F.col("table_name") == "box") & F.element_at("changes", F.lit(WEARER)).isNotNull()
    open_ = stored(updates.select("at", "update_id", "table_name", "row_key", "target", "changes", F.coalesce(wears, F.lit(False)).alias("wears")), "update_steps")
    decided = []
    while not open_.isEmpty():
        hopeful = stored(_with_hope(open_, rows), "update_steps")
        ready = open_.join(_waiting(hopeful, rows), "at", "left_anti")
        decided.append(stored(_judge(ready, rows, rest), "update_steps"))
        rows = _apply(rows, decided[-1].where("reason IS NULL"))
        open_ = stored(open_.join(decided[-1].select("at"), "at", "left_anti"), "update_steps")
    empty = open_.select("*", F.lit(None).cast("bigint").alias("rid"), *[F.lit(None).cast("array<string>").alias(c) for c in ("old_row", "new_row")],
                         F.lit(None).cast("string").alias("reason"))
    return reduce(DataFrame.unionByName, decided, empty), rows


def _last_keys(done: DataFrame) -> DataFrame:
    """(parent, old_key, new_key): where each changed key of a parent table ends up."""
    moves = done.where(F.col("target").isNotNull() & F.col("table_name").isin(*PARENTS)).select(
        F.col("table_name").alias("parent"), F.col("row_key").alias("old_key"), F.col("target").alias("new_key"), "at")
    ends = follow_to_end(next_moves(moves, ["parent"], "at"), "at", "nxt")
    first = moves.groupBy("parent", "old_key").agg(F.min("at").alias("at"))
    return first.join(ends, "at").join(moves.select(F.col("at").alias("end"), "new_key"), "end").select("parent", "old_key", "new_key")


def update_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the row updates in order; report each with its row before and after, NULL where it was refused.

    Writes the six tables with repeated rows taken once, and the refused updates with a reason to a quarantine, all
    under a fresh run folder.
    """
    t = load(spark, folder)
    run = new_run_folder(spark, "update_statements")
    judged = judge_sets(with_global_index(t.update_row.dropDuplicates(["update_id"]), ["requested_at", "update_id"], "at"))
    judged = write_and_reload(spark, judged, os.path.join(run, "updates"))
    good = _with_target(judged.where("changes IS NOT NULL"))
    split = _split_tables(t, stored(_named_keys(good), "update_steps"), run)
    decided, rows = decide_updates(good, split)
    decided = write_and_reload(spark, decided, os.path.join(run, "decisions"))
    last = stored(_last_keys(decided.where("reason IS NULL")), "update_steps")
    for name, table in split.items():
        others = table.where("NOT named").drop("named")
        for parent, at in REFERENCES[name]:
            if parent in ("worker", "product"):  # a row that refers to a changed box or slot was named itself
                column = SCHEMAS[name].fieldNames()[at[0]]
                others = rename_column(others, column, last.where(F.col("parent") == parent), mostly_null=(name, column) in NULLABLE)
        own = rows.where(F.col("table_name") == name).select(*[F.get("cells", F.lit(i)).cast(f.dataType).alias(f.name) for i, f in enumerate(SCHEMAS[name])])
        others.unionByName(own).write.parquet(table_path(run, name))
    out = judged.select("update_id").join(decided.select("update_id", "reason", "old_row", "new_row", F.lit(True).alias("_judged")), "update_id", "left")
    out = out.withColumn("reason", F.when(F.col("_judged"), F.col("reason")).otherwise(BAD_SETS))
    out.where("reason IS NOT NULL").select("update_id", "reason").write.parquet(os.path.join(run, "quarantine"))
    accepted = F.col("reason").isNull()
    return out.select("update_id", accepted.alias("accepted"), F.when(accepted, F.col("old_row")).alias("old_row"), F.when(accepted, F.col("new_row")).alias("new_row"))
