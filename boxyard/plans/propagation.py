"""Deletes and renames of parent rows, carried into the referring rows.

The warehouse's foreign keys restrict deletion of a worker who collects or
organizes, a cheese held by a box and an occupied slot; deleting a box
cascades to its cheese and storage rows, and deleting a worker clears the
wearer of its boxes.  Every key change cascades into all referring columns.
Requests are feeds: copies of a request id are one request.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxyard.functions.text import slot_key, slot_parts
from boxyard.operators.checks import orphans_in_columns, repeated_values, row_rules
from boxyard.operators.propagation import cascade_delete, rename_column, rename_pair, set_null
from boxyard.operators.relational import latest_per_key
from boxyard.plans.feeds import overlay_latest
from boxyard.plans.validation import table_rules
from boxyard.plans.warehouse import FOREIGN_KEYS, PRIMARY_KEYS
from boxyard.session import new_run_folder
from boxyard.sources.schema import WAREHOUSE
from boxyard.sources.snapshot import write_tables
from boxyard.sources.tables import load

TARGETS = ("worker", "box", "product", "slot")


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def requested_keys(requests: DataFrame, target: str, key_col: str = "key") -> DataFrame:
    return requests.where(F.col("target") == target).select(F.col(key_col).alias("key")).distinct()


def _per_key(df: DataFrame, key, metric: str, target: str) -> DataFrame:
    return (df.select(key.alias("key")).where(F.col("key").isNotNull()).groupBy("key")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(target).alias("target"), "key", F.lit(metric).alias("metric"), "n"))


def _blocking_names(box: DataFrame) -> DataFrame:
    """One row per box row and distinct name among its collector and organizer."""
    return box.select(F.explode(F.array_distinct(F.array("collector", "organizer"))).alias("name"), "box_id")


def impact_facts(t, keys: dict[str, DataFrame]) -> DataFrame:
    """(target, key, metric, n) counts of rows that deleting each requested key touches.

    Child tables are first semi-joined with the requested keys, so only rows
    that matter reach the grouping; a hot requested key is combined map-side.
    """
    def only(df, col, target):
        return df.join(keys[target].select(F.col("key").alias("_k")), col == F.col("_k"), "left_semi")

    slot_text = slot_key(F.col("shelf"), F.col("rack"))
    parts = [
        _per_key(only(t.worker, F.col("name"), "worker"), F.col("name"), "parents", "worker"),
        _per_key(only(t.box, F.col("box_id"), "box"), F.col("box_id"), "parents", "box"),
        _per_key(only(t.product, F.col("name"), "product"), F.col("name"), "parents", "product"),
        _per_key(only(t.slot, slot_text, "slot"), slot_text, "parents", "slot"),
        _per_key(only(t.box_product, F.col("box_id"), "box"), F.col("box_id"), "removed", "box"),
        _per_key(only(t.box_storage, F.col("box_id"), "box"), F.col("box_id"), "removed", "box"),
        _per_key(only(t.box.select("wearer"), F.col("wearer"), "worker"), F.col("wearer"), "nulled", "worker"),
        _per_key(only(t.box_product.select("box_id", "product_name"), F.col("product_name"), "product"),
                 F.col("product_name"), "blocking", "product"),
        _per_key(only(t.box_storage, slot_text, "slot"), slot_text, "blocking", "slot"),
    ]
    names = _blocking_names(t.box)
    parts.append(_per_key(only(names, F.col("name"), "worker").select("name"), F.col("name"), "blocking", "worker"))
    facts = _union(parts)
    return facts.groupBy("target", "key").agg(
        *[F.sum(F.when(F.col("metric") == m, F.col("n")).otherwise(0)).alias(m)
          for m in ("parents", "removed", "nulled", "blocking")])


def one_per_request(requests: DataFrame) -> DataFrame:
    return requests.dropDuplicates(["request_id"])


def removal_impact_of(t) -> DataFrame:
    reqs = one_per_request(t.removal_request)
    keys = {tg: requested_keys(reqs, tg) for tg in TARGETS}
    facts = impact_facts(t, keys)
    out = reqs.select("request_id", "target", "key").join(facts, ["target", "key"], "left")
    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    return out.select("request_id", z("parents").alias("parents"), z("removed").alias("removed_children"),
                      z("nulled").alias("nulled_children"), z("blocking").alias("blocking_children"))


def removal_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Per removal request: rows deleting the key would remove, clear, or that block it."""
    return removal_impact_of(load(spark, folder))


def delete_restrict_check(spark: SparkSession, folder: str) -> DataFrame:
    """Requested keys that a restricting child refers to, with the number of distinct such rows."""
    t = load(spark, folder)
    slot_text = slot_key(F.col("shelf"), F.col("rack"))
    named = _union([
        _blocking_names(t.box.select("box_id", "collector", "organizer").distinct()).select(F.lit("worker").alias("target"), F.col("name").alias("key")),
        t.box_product.distinct().select(F.lit("product").alias("target"), F.col("product_name").alias("key")),
        t.box_storage.distinct().select(F.lit("slot").alias("target"), slot_text.alias("key"))])
    children = named.groupBy("target", "key").agg(F.count("*").alias("children"))
    return children.join(t.removal_request.select("target", "key").distinct(), ["target", "key"], "left_semi")


def delete_cascade_boxes(spark: SparkSession, folder: str) -> DataFrame:
    """Cheese and storage rows left once the requested boxes are deleted (ON DELETE CASCADE)."""
    t = load(spark, folder)
    gone = requested_keys(t.removal_request, "box")
    bp = cascade_delete(t.box_product.distinct(), "box_id", gone, "key")
    bs = cascade_delete(t.box_storage.distinct(), "box_id", gone, "key")
    run = new_run_folder(spark, "delete_cascade_boxes")
    write_tables({"box_product": bp, "box_storage": bs}, run)
    bp = spark.read.parquet(os.path.join(run, "box_product.parquet"))
    bs = spark.read.parquet(os.path.join(run, "box_storage.parquet"))
    return (bp.select(F.lit("box_product").alias("table_name"), "box_id", F.col("product_name").alias("other"))
            .unionByName(bs.select(F.lit("box_storage").alias("table_name"), "box_id",
                                   slot_key(F.col("shelf"), F.col("rack")).alias("other"))))


def delete_set_null_wearers(spark: SparkSession, folder: str) -> DataFrame:
    """Boxes with the wearer cleared where the wearer's deletion is requested (ON DELETE SET NULL)."""
    t = load(spark, folder)
    return set_null(t.box.distinct(), "wearer", requested_keys(t.removal_request, "worker"), "key").distinct()


def latest_mapping(requests: DataFrame, target: str) -> DataFrame:
    """(old_key, new_key) per old key of ``target``: the latest request by (requested_at, request_id)."""
    r = requests.where(F.col("target") == target).select("old_key", "new_key", "requested_at", "request_id")
    return latest_per_key(r, ["old_key"], ["requested_at", "request_id"]).select("old_key", "new_key")


def update_cascade_worker_names(spark: SparkSession, folder: str) -> DataFrame:
    """Boxes with renamed workers carried into collector, organizer and wearer (no chaining)."""
    t = load(spark, folder)
    m = latest_mapping(t.rename_request, "worker")
    out = t.box.distinct()
    for c in ("collector", "organizer", "wearer"):
        out = rename_column(out, c, m, mostly_null=c == "wearer")
    return out


def slot_mapping(requests: DataFrame) -> DataFrame:
    """(old_shelf, old_rack, new_shelf, new_rack) from valid slot renames, latest per old pair."""
    r = requests.where(F.col("target") == "slot")
    ok_o, os_, or_ = slot_parts(F.col("old_key"))
    ok_n, ns, nr = slot_parts(F.col("new_key"))
    r = r.where(ok_o & ok_n).select(os_.alias("old_shelf"), or_.alias("old_rack"), ns.alias("new_shelf"),
                                    nr.alias("new_rack"), "requested_at", "request_id")
    return latest_per_key(r, ["old_shelf", "old_rack"], ["requested_at", "request_id"])


def update_cascade_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Storage rows with moved slot coordinates, both parts of the composite key together."""
    t = load(spark, folder)
    return rename_pair(t.box_storage.distinct(), ["shelf", "rack"], slot_mapping(t.rename_request),
                       ["old_shelf", "old_rack"], ["new_shelf", "new_rack"])


def apply_removals(spark: SparkSession, folder: str) -> DataFrame:
    """Judge each removal request alone, then delete the deletable keys with their actions.

    Outcome is 'unknown' for a missing key, 'refused' when a restricting child
    exists and 'deleted' otherwise; the new tables are written under a fresh
    run folder with refused keys untouched.
    """
    t = load(spark, folder)
    impact = removal_impact_of(t)
    reqs = one_per_request(t.removal_request).select("request_id", "target", "key")
    judged = impact.join(reqs, "request_id").withColumn(
        "outcome", F.when(F.col("parents") == 0, "unknown").when(F.col("blocking_children") > 0, "refused")
        .otherwise("deleted"))
    judged = judged.withColumn("cascaded", F.when(F.col("outcome") == "deleted",
                                                  F.col("removed_children") + F.col("nulled_children"))
                               .otherwise(F.lit(0)).cast("long"))
    run = new_run_folder(spark, "apply_removals")
    jpath = os.path.join(run, "outcomes")
    judged.select("request_id", "target", "key", "outcome", "cascaded").write.parquet(jpath)
    judged = spark.read.parquet(jpath)
    gone = {tg: judged.where((F.col("outcome") == "deleted") & (F.col("target") == tg)).select("key").distinct()
            for tg in TARGETS}
    slot_text = slot_key(F.col("shelf"), F.col("rack"))
    new = {
        "worker": t.worker.join(gone["worker"], F.col("name") == F.col("key"), "left_anti"),
        "box": set_null(t.box.join(gone["box"], F.col("box_id") == F.col("key"), "left_anti"),
                        "wearer", gone["worker"], "key"),
        "product": t.product.join(gone["product"], F.col("name") == F.col("key"), "left_anti"),
        "slot": t.slot.join(gone["slot"], slot_text == F.col("key"), "left_anti"),
        "box_product": cascade_delete(t.box_product, "box_id", gone["box"], "key"),
        "box_storage": cascade_delete(t.box_storage, "box_id", gone["box"], "key"),
    }
    write_tables({n: new[n] for n in WAREHOUSE}, os.path.join(run, "tables"))
    return judged.select("request_id", "outcome", "cascaded")


# --- generic delete and update over a snapshot ---------------------------------------

def _doomed_keys(tables: dict[str, DataFrame], table: str, condition) -> DataFrame:
    return tables[table].where(condition).select(*PRIMARY_KEYS[table]).distinct()


def _naming(child: DataFrame, cols, keys: DataFrame, pcols, how: str = "left_semi") -> DataFrame:
    return child.join(keys.select(*[F.col(p).alias(c) for p, c in zip(pcols, cols)]), list(cols), how)


def delete_impact(tables: dict[str, DataFrame], table: str, condition) -> DataFrame:
    """One row of what deleting the rows of ``table`` that meet ``condition`` would touch.

    Has ``matched`` rows, ``blocking`` rows that restrict the deletion (one naming two keys counts once),
    ``removed_children`` and ``cleared_wearers``.
    """
    keys = _doomed_keys(tables, table, condition)
    found = [tables[table].where(condition).select(F.lit("matched").alias("kind"))]
    rest = dict(tables)
    for child, cols, parent, pcols, action in FOREIGN_KEYS:
        if parent == table:
            kind = {"restrict": "blocking", "cascade": "removed_children", "set_null": "cleared_wearers"}[action]
            found.append(_naming(rest[child] if action == "restrict" else tables[child], cols, keys, pcols).select(F.lit(kind).alias("kind")))
            if action == "restrict":
                rest[child] = _naming(rest[child], cols, keys, pcols, "left_anti")
    return _union(found).agg(*[F.count_if(F.col("kind") == k).alias(k) for k in (
        "matched", "blocking", "removed_children", "cleared_wearers")]).select(F.lit(table).alias("table_name"), "*")


def delete_rows(tables: dict[str, DataFrame], table: str, condition) -> dict[str, DataFrame]:
    """The tables without the rows that meet ``condition``; children are removed or cleared, nothing is refused."""
    keys = _doomed_keys(tables, table, condition)
    new = dict(tables)
    new[table] = tables[table].where(~F.coalesce(condition, F.lit(False)))
    for child, cols, parent, pcols, action in FOREIGN_KEYS:
        if parent == table and action == "cascade":
            new[child] = cascade_delete(new[child], cols[0], keys, pcols[0])
        elif parent == table and action == "set_null":
            new[child] = set_null(new[child], cols[0], keys, pcols[0])
    return new


def delete_where(tables: dict[str, DataFrame], table: str, condition) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete the rows of ``table`` where ``condition`` is true, with the declared actions.

    A NULL condition keeps the row.  If any restricting child refers to a deleted key the whole delete is
    refused: the tables come back unchanged with the refusals as (child, value).  One action runs to test that.
    """
    keys = _doomed_keys(tables, table, condition)
    refusals = [keys.select(F.lit("").alias("child"), F.lit("").alias("value")).limit(0)]
    for child, cols, parent, pcols, action in FOREIGN_KEYS:
        if parent == table and action == "restrict":
            value = slot_key(F.col(cols[0]), F.col(cols[1])) if len(cols) == 2 else F.col(cols[0])
            refusals.append(_naming(tables[child], cols, keys, pcols).select(
                F.lit(f"{child}.{','.join(cols)}").alias("child"), value.alias("value")))
    refused = _union(refusals).distinct()
    return (delete_rows(tables, table, condition) if refused.isEmpty() else dict(tables)), refused


def update_boxes(tables: dict[str, DataFrame], updates: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Update box rows by id with (box_id, column_name, new_value) rows, those of one box together.

    A box's update is refused if its new row breaks a rule or names an unknown worker, or if its new id is held
    by another box or wanted by several.  Returns the new tables and the images (box_id, old, new), where
    ``new`` is NULL if refused; ids of no box are left out.  A box whose wearer goes from NULL to a worker
    loses its storage row, and id changes cascade into box_product and box_storage.
    """
    box = tables["box"]
    rows = box.join(updates.select("box_id").distinct(), "box_id", "left_semi").select(*box.columns).distinct()
    is_id = F.col("column_name") == "box_id"
    ids = updates.where(is_id).select("box_id", F.struct(F.col("new_value").alias("id")).alias("_to"))
    changed = overlay_latest(rows, updates.where(~is_id).select("box_id", "column_name", "new_value")).join(ids, "box_id", "left")
    key = F.when(F.col("_to").isNotNull(), F.col("_to.id")).otherwise(F.col("box_id")).alias("box_id")
    changed = changed.select("box_id", F.struct(*[key if c == "box_id" else F.col(c) for c in box.columns]).alias("new"))
    images = rows.select("box_id", F.struct(*box.columns).alias("old")).join(changed, "box_id").checkpoint()

    after = images.select(F.col("box_id").alias("row_key"), "new.*")
    moved = after.where("row_key <> box_id")
    taken = box.select("box_id").distinct().unionByName(repeated_values(moved, ["box_id"]).select("box_id"))
    refused = _union([
        row_rules(after, F.col("row_key"), table_rules("box")).select("row_key"),
        orphans_in_columns(after, ["row_key"], ["collector", "organizer", "wearer"], tables["worker"], "name").select("row_key"),
        moved.join(taken, "box_id", "left_semi").select("row_key")]).distinct().select(F.col("row_key").alias("box_id"), F.lit(True).alias("_no"))
    images = images.join(refused, "box_id", "left").select(
        "box_id", "old", F.when(F.col("_no").isNull(), F.col("new")).alias("new")).checkpoint()

    done = images.where("new is not null")
    released = done.where("old.wearer is null and new.wearer is not null").select("box_id")
    moves = done.where("box_id <> new.box_id").select(F.col("box_id").alias("old_key"), F.col("new.box_id").alias("new_key"))
    return {**tables,
            "box": box.join(done.select("box_id"), "box_id", "left_anti").select(*box.columns).unionByName(done.select("new.*")),
            "box_storage": rename_column(tables["box_storage"].join(released, "box_id", "left_anti"), "box_id", moves),
            "box_product": rename_column(tables["box_product"], "box_id", moves)}, images
