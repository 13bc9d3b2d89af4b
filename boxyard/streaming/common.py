"""Shared pieces of the streaming jobs: typed file streams, runs to completion, upsert logs.

The streaming jobs keep their state in Spark's state store under a
checkpoint folder, so a stopped job resumes where it left off.  Sinks are
written from ``foreachBatch`` into one folder per micro-batch id.  A
micro-batch replayed after a failure carries the same rows (file sources
replay deterministically), so it replaces its own folder: a write that was
cut short is completed, and nothing is appended twice.  The write always
runs, because it is what brings the state store up to date.  Readers combine
those folders per key.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from boxyard.sources.schema import nullable_schema


def read_feed_stream(spark: SparkSession, source_dir: str, table: str, files_per_batch: int = 1) -> DataFrame:
    """A file stream of a feed under its declared schema (no inference)."""
    return (spark.readStream.schema(nullable_schema(table)).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


def batch_writer(out_dir: str, split: Callable[[DataFrame], dict[str, DataFrame]]):
    """A foreachBatch function writing each named part to ``<out_dir>/<part>/batch=<id>``."""
    def write(df: DataFrame, batch_id: int) -> None:
        for name, part in split(df).items():
            part.write.mode("overwrite").parquet(os.path.join(out_dir, name, f"batch={batch_id}"))
    return write


def run_available(stream: DataFrame, checkpoint: str, writer, output_mode: str = "append") -> None:
    """Process everything available now, in micro-batches, then stop."""
    q = (stream.writeStream.foreachBatch(writer).outputMode(output_mode)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception():
        raise q.exception()
