"""Sinks for ``foreachBatch`` that write every micro-batch once.

A batch replayed after a restart (Spark re-runs the last uncommitted batch from
its checkpoint) writes its own folder again, so nothing is lost or kept twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def append_batch(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """Write the batch to its own ``batch_id=N`` folder (a replay overwrites the same folder)."""
    batch.write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/batch_id={batch_id}")


def read_appended(spark: SparkSession, table_dir: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_dir)
