"""Approximate nearest neighbours by cosine, with cross-polytope hashing.

A vector is turned by fast pseudo-random rotations (random signs, then a Hadamard transform, three times) and
falls into the bucket of the signed axis it lies nearest to.  Every table has its own rotation.  A query looks
into the buckets of its ``probes`` nearest axes in every table, and all vectors there are ranked by their exact
cosine.  Equal vectors are searched once.

Buckets are joined in blocks of bounded size: a bucket with many vectors is split, and its queries meet each
part.  A query that finds too few vectors looks into all buckets of one table, which hold every vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from boxyard.llm.texts import read, stored

TABLES, PROBES = 4, 28
BLOCK_VECTORS, BLOCK_QUERIES = 1 << 16, 1 << 14
# Cosines this close may be equal but for rounding; exact ones are worked out for so many pairs at once.
TIE, PAIRS = 1e-9, 1 << 14


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def rotated(vectors: np.ndarray, table: int) -> np.ndarray:
    """Vectors after the pseudo-random rotation of a table, padded with zeros to a power of two."""
    size = 1 << max(vectors.shape[1] - 1, 0).bit_length()
    out = np.zeros((len(vectors), size))
    out[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng([table, size]).choice([-1.0, 1.0], (3, size))
    for sign in signs:
        out *= sign
        half = 1
        while half < size:
            pairs = out.reshape(len(out), -1, 2, half)
            out = np.concatenate([pairs[:, :, :1] + pairs[:, :, 1:], pairs[:, :, :1] - pairs[:, :, 1:]], 2).reshape(len(out), size)
            half *= 2
    return out


def _hashed(batches: Iterator[pa.RecordBatch], tables: int, probes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        widths = batch.column("vector").value_lengths().to_numpy()
        for width in np.unique(widths):
            part = batch.filter(pa.array(widths == width))
            vectors = _matrix(part.column("vector"))
            vectors /= np.abs(vectors).max(1, keepdims=True)
            for table in range(tables):
                turned = rotated(vectors, table)
                axes = np.concatenate([turned, -turned], 1)
                count = min(probes, axes.shape[1])
                near = np.argpartition(-axes, count - 1, 1)[:, :count] if count < axes.shape[1] else np.argsort(-axes, 1)
                rows = pa.array(np.repeat(np.arange(len(vectors)), count))
                yield pa.record_batch({"bucket": pa.array((int(width) * tables + table) * 2 * turned.shape[1] + near.ravel(), pa.int64()),
                                       **{n: part.column(n).take(rows) for n in part.schema.names}})


def _cosines(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Row by row in double precision; a pair gives the same value in whatever block it stands."""
    # Scaling by a power of two is exact and keeps the squares of very large or small components finite.
    a = np.ldexp(queries, -np.frexp(np.abs(queries).max(1, keepdims=True))[1])
    b = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1, keepdims=True))[1])
    return (a * b).sum(1) / np.sqrt((a * a).sum(1) * (b * b).sum(1))


def _nearest(queries: pa.Table, vectors: pa.Table, count: int) -> pa.Table:
    empty = pa.table({"query": pa.array([], pa.int64()), "id": pa.array([], pa.int64()),
                      "ids": pa.array([], pa.list_(pa.int64())), "score": pa.array([], pa.float64())})
    if not queries.num_rows or not vectors.num_rows:
        return empty
    asked, held = (_matrix(t["vector"].combine_chunks()) for t in (queries, vectors))
    unit = held / np.abs(held).max(1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    ids, out = vectors["id"].to_numpy(), [empty]
    keep = min(count, len(held))
    for start in range(0, len(asked), 128):
        part = asked[start : start + 128]
        scaled = part / np.abs(part).max(1, keepdims=True)
        rough = scaled @ unit.T
        # All that may tie with the last place get an exact score, so that the smaller id wins.
        least = np.partition(rough, len(held) - keep, 1)[:, len(held) - keep] - TIE * np.linalg.norm(scaled, axis=1)
        row, near = np.nonzero(rough >= least[:, None])
        score = np.concatenate([_cosines(part[row[i : i + PAIRS]], held[near[i : i + PAIRS]]) for i in range(0, len(row), PAIRS)])
        order = np.lexsort((ids[near], -score, row))
        order = order[np.arange(len(row)) - np.searchsorted(row, row) < keep]
        out.append(pa.table({"query": queries["id"].take(pa.array(start + row[order])), "id": pa.array(ids[near[order]]),
                             "ids": vectors["ids"].take(pa.array(near[order])), "score": pa.array(score[order])}))
    return pa.concat_tables(out).combine_chunks()


def _search(queries: DataFrame, vectors: DataFrame, count: int, tables: int, probes: int) -> DataFrame:
    """The nearest classes of equal vectors for each distinct query vector."""
    hashed = lambda df, n, more: df.mapInArrow(partial(_hashed, tables=tables, probes=n),
                                               f"bucket bigint, id bigint, vector array<float>{more}")
    index, asked = hashed(vectors.select("id", "vector", "ids"), 1, ", ids array<bigint>"), hashed(queries, probes, "")
    parts = lambda df, size, name: df.groupBy("bucket").agg(F.ceil(F.count("*") / size).cast("int").alias(name))
    # One row for each bucket; their number depends on the tables and the vectors' width alone.
    sizes = stored(parts(index, BLOCK_VECTORS, "held").join(parts(asked, BLOCK_QUERIES, "asked"), "bucket"), "buckets")
    own = lambda name: F.pmod(F.xxhash64("id"), F.col(name))
    every = lambda name: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(name).cast("bigint") - 1))
    index = index.join(F.broadcast(sizes), "bucket").withColumn("a", own("held")).withColumn("b", every("asked"))
    asked = asked.join(F.broadcast(sizes), "bucket").withColumn("b", own("asked")).withColumn("a", every("held"))
    block = ["bucket", "a", "b"]
    near = (asked.select(*block, "id", "vector").groupBy(*block)
            .cogroup(index.select(*block, "id", "vector", "ids").groupBy(*block))
            .applyInArrow(partial(_nearest, count=count), "query bigint, id bigint, ids array<bigint>, score double"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return (near.dropDuplicates(["query", "id"]).withColumn("place", F.row_number().over(best))
            .where(F.col("place") <= count).drop("place"))


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 5, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``count`` nearest vectors found for each query, itself left out.

    Both frames have ``vec_id`` and ``embedding``, and queries are rows of ``vectors``.  Equal scores rank by
    ``vec_id``.  Null or zero vectors, vectors with null or non-finite components, and null ids take no part;
    vectors of different widths never meet.  Repeated rows count once.
    """
    usable = F.expr("vec_id is not null and exists(embedding, x -> x != 0) and "
                    "forall(embedding, x -> x is not null and abs(x) < double('infinity'))")
    clean = lambda df: df.where(usable).select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<float>").alias("vector"))
    # Of equal vectors only the least ids can appear in a result: as many as asked for, and the query's own.
    least = Window.partitionBy("vector").orderBy("vec_id")
    classes = (clean(vectors).distinct().withColumn("place", F.row_number().over(least)).where(F.col("place") <= count + 1)
               .groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")))
    classes = stored(classes.select(F.col("ids")[0].alias("id"), "vector", "ids"), "vectors")
    asked = stored(clean(queries).distinct().join(classes.select("id", "vector"), "vector").select("vec_id", "id"), "queries")
    distinct = classes.join(asked.select("id").distinct(), "id", "left_semi").select("id", "vector")
    found = stored(_search(distinct, classes, count + 1, tables, probes), "neighbours")
    enough = found.groupBy("query").agg(F.sum(F.size("ids")).alias("n")).where(F.col("n") > count)
    short = stored(distinct.join(enough, distinct.id == enough["query"], "left_anti"), "queries")
    if not short.isEmpty():
        again = _search(short, classes, count + 1, 1, 1 << 30)
        found = found.join(short, found["query"] == short.id, "left_anti").union(again)
    lists = found.groupBy("query").agg(F.collect_list(F.struct((-F.col("score")).alias("far"), "ids")).alias("near"))
    ranked = F.expr(f"""slice(array_sort(filter(flatten(transform(near,
        c -> transform(c.ids, i -> struct(c.far as far, i as vec_id)))), x -> x.vec_id != query_id)), 1, {count})""")
    return (asked.withColumnRenamed("vec_id", "query_id").join(lists, F.col("id") == F.col("query"))
            .select("query_id", F.posexplode(ranked).alias("rank", "one"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "one.vec_id", (-F.col("one.far")).alias("score")))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
