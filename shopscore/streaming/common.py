"""Stream sources and job folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shopscore.session import checkpoint_root
from shopscore.sources.tables import SCHEMAS, use_utc


def read_landed_stream(spark: SparkSession, source_dir: str, table: str, pattern: str = "*.parquet",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a landing folder with the table's declared schema.

    ``pattern`` selects the table's files inside the folder; each micro-batch
    picks up files not seen before (the source's own checkpointed file log).
    """
    use_utc(spark)
    reader = spark.readStream.schema(SCHEMAS[table]).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def read_table_stream(spark: SparkSession, base_dir: str, table: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a landed table ``<base_dir>/<table>.parquet``: its part files when it is a folder,
    or the single file itself (picked out of ``base_dir`` by name)."""
    from shopscore.sources.tables import table_path

    path = table_path(base_dir, table)
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory():
        return read_landed_stream(spark, path, table, "*.parquet", max_files_per_trigger)
    return read_landed_stream(spark, base_dir, table, f"{table}.parquet", max_files_per_trigger)


def job_folders(spark: SparkSession, name: str) -> tuple[str, str]:
    """Fresh (output, checkpoint) folders for a run under the session's shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/") + f"/streams/{name}-{uuid.uuid4().hex[:12]}"
    return root + "/out", root + "/checkpoint"
