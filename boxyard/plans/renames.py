"""Key renames: resolve rename chains and carry accepted renames into every referring column.

Requests are replayed in ``(requested_at, request_id)`` order per target
without a sequential loop: acceptance is decided in rounds of joins against
the set of current keys (see :func:`boxyard.operators.chains.decide_moves`),
and the key a row ends up with is found by pointer doubling along chains of
accepted renames.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxyard.functions.text import slot_key, slot_parts
from boxyard.operators.chains import chain_starts, decide_moves, follow_to_end, next_moves, predecessors
from boxyard.operators.propagation import rename_column, rename_pair
from boxyard.operators.relational import with_global_index
from boxyard.session import new_run_folder
from boxyard.sources.schema import BOX_ID_LEN, TEXT_LEN, WAREHOUSE, WORKER_NAME_LEN
from boxyard.sources.snapshot import write_tables
from boxyard.sources.tables import load

ORDER = ["requested_at", "request_id"]
KEY_LIMITS = {"worker": WORKER_NAME_LEN, "box": BOX_ID_LEN, "product": TEXT_LEN}


def chain_ends(moves: DataFrame, group=("target",), order=ORDER, node="request_id") -> DataFrame:
    """(node, pred, end, steps) for each move: the move it continues and the last move of its chain."""
    pred = predecessors(moves, list(group), list(order), node)
    nxt = pred.where(F.col("pred").isNotNull()).select(F.col("pred").alias(node), F.col(node).alias("nxt"))
    links = moves.select(node).join(nxt, node, "left")
    ends = follow_to_end(links, node, "nxt")
    return pred.join(ends, node)


def rename_chain_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Per target and original key: the key it ends up as and the number of renames that moved it.

    A request moves every original that stands at its old key at that moment.  If there is none, its old key
    becomes an original itself, and a former chain of the same original is given up.
    """
    reqs = load(spark, folder).rename_request.dropDuplicates(["request_id"])
    reqs = with_global_index(reqs, ORDER, "at").select("target", "old_key", "new_key", "at").checkpoint(eager=True)
    links = next_moves(reqs, ["target"], "at").checkpoint(eager=True)
    starts = chain_starts(reqs, links, ["target"], "at").groupBy("target", "old_key").agg(F.max("at").alias("at"))
    last = reqs.select(F.col("at").alias("end"), F.col("new_key").alias("final_key"))
    return (starts.join(follow_to_end(links, "at", "nxt"), "at").join(last, "end")
            .select("target", F.col("old_key").alias("original_key"), "final_key", (F.col("steps") + 1).cast("int").alias("hops")))


def current_keys(t) -> DataFrame:
    """(target, key) of every key present in the four parent tables."""
    return (t.worker.select(F.lit("worker").alias("target"), F.col("name").alias("key"))
            .unionByName(t.box.select(F.lit("box").alias("target"), F.col("box_id").alias("key")))
            .unionByName(t.product.select(F.lit("product").alias("target"), F.col("name").alias("key")))
            .unionByName(t.slot.select(F.lit("slot").alias("target"), slot_key(F.col("shelf"), F.col("rack")).alias("key")))
            .where(F.col("key").isNotNull()))


def static_ok(reqs: DataFrame) -> DataFrame:
    """Add ``ok``: the request passes the checks that need no table (target, lengths, slot format)."""
    ok_old, _, _ = slot_parts(F.col("old_key"))
    ok_new, _, _ = slot_parts(F.col("new_key"))
    length_ok = F.lit(False)
    for target, n in KEY_LIMITS.items():
        length_ok = length_ok | ((F.col("target") == target) & (F.char_length("new_key") <= n))
    ok = (length_ok | ((F.col("target") == "slot") & ok_old & ok_new)) & F.col("old_key").isNotNull() \
        & F.col("new_key").isNotNull()
    return reqs.withColumn("ok", F.coalesce(ok, F.lit(False)))


def resolve_renames(t) -> DataFrame:
    """Per request: accepted, final_key, and whether it starts a chain (for the key mapping)."""
    reqs = static_ok(t.rename_request.dropDuplicates(["request_id"]))
    decided = decide_moves(reqs, current_keys(t), ["target"], ORDER, "request_id", "ok")
    reqs = reqs.join(decided, "request_id")
    won = reqs.where("accepted")
    ch = chain_ends(won)
    last = won.select(F.col("request_id").alias("end"), F.col("new_key").alias("final_key"))
    resolved = ch.join(last, "end").select("request_id", "final_key", F.col("pred").isNull().alias("starts"))
    return reqs.join(resolved, "request_id", "left")


def apply_mapping(t, mapping: DataFrame) -> dict[str, DataFrame]:
    """The six tables with every key and reference renamed by (target, old_key -> new_key)."""
    def m(target):
        return mapping.where(F.col("target") == target).select("old_key", "new_key")

    w, b, p = m("worker"), m("box"), m("product")
    s = mapping.where(F.col("target") == "slot")
    _, os_, or_ = slot_parts(F.col("old_key"))
    _, ns, nr = slot_parts(F.col("new_key"))
    s = s.select(os_.alias("os"), or_.alias("or"), ns.alias("ns"), nr.alias("nr"))
    box = t.box
    for c in ("collector", "organizer", "wearer"):
        box = rename_column(box, c, w, mostly_null=c == "wearer")
    return {
        "worker": rename_column(t.worker, "name", w),
        "box": rename_column(box, "box_id", b),
        "product": rename_column(t.product, "name", p),
        "slot": rename_pair(t.slot, ["shelf", "rack"], s, ["os", "or"], ["ns", "nr"]),
        "box_product": rename_column(rename_column(t.box_product, "box_id", b), "product_name", p),
        "box_storage": rename_pair(rename_column(t.box_storage, "box_id", b), ["shelf", "rack"], s,
                                   ["os", "or"], ["ns", "nr"]),
    }


def apply_key_renames(spark: SparkSession, folder: str) -> DataFrame:
    """Apply rename requests in order; write the renamed tables and a quarantine of rejected requests.

    A request is rejected when its old key is not current, its new key is
    already current, the new key is too long for its target, or a slot key is
    not two non-negative integers joined by ':'.
    """
    t = load(spark, folder)
    run = new_run_folder(spark, "apply_key_renames")
    path = os.path.join(run, "decisions")
    resolve_renames(t).write.parquet(path)
    res = spark.read.parquet(path)
    mapping = res.where(F.col("accepted") & F.col("starts")).select("target", "old_key", F.col("final_key").alias("new_key"))
    write_tables({n: d for n, d in apply_mapping(t, mapping).items() if n in WAREHOUSE}, os.path.join(run, "tables"))
    res.where(~F.col("accepted")).select("request_id", "target", "old_key", "new_key").write.parquet(
        os.path.join(run, "quarantine"))
    return res.select("request_id", "accepted", F.when(F.col("accepted"), F.col("final_key")).alias("final_key"))
