"""Writers: tables replaced as a whole, tables merged partition by partition, and CSV export.

A replaced table is written beside its predecessor and then put behind a view
of the table's name, so readers of the old one finish undisturbed. A merged
table keeps what earlier loads put in: a load rewrites only the partitions that
it touches, which Spark swaps when all of them are written. Repeating a load
changes nothing, so a load that was cut short is simply run again.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscore.session import checkpoint_root

#: Marks a row that only keeps a partition's place. Spark leaves partitions without new rows as they were.
PLACE = "_place"
BUCKET = "_bucket"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on whatever file system the path names."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def table_folder(spark: SparkSession, name: str) -> str:
    """Folder of a stored table in the session's shared folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/tables/{name}"


def replace_table(rows: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` as a new table, point the view ``name`` at it and return it.

    Earlier tables of that name stay until someone drops them.
    """
    spark = rows.sparkSession
    version = f"{name}_{uuid.uuid4().hex}"
    rows.write.partitionBy(*partition_by).option("path", table_folder(spark, version)).saveAsTable(version)
    columns = ", ".join(f"`{c}`" for c in rows.columns)
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT {columns} FROM `{version}`")
    return spark.table(version).select(*[F.col(f"`{c}`") for c in rows.columns])


def replacing_table(rows: Callable[[SparkSession, str], DataFrame], name: str,
                    partition_by: Sequence[str] = ()) -> Callable[[SparkSession, str], DataFrame]:
    """A job that replaces the table ``name`` with ``rows(spark, base_dir)`` and returns it."""

    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return replace_table(rows(spark, base_dir), name, partition_by)

    job.__doc__ = f"Replace the table ``{name}`` with what the landed tables under ``base_dir`` give, and return it."
    return job


def replace_partitions(rows: DataFrame, folder: str, column: str, values: Sequence[int]) -> None:
    """Make ``rows`` the content of the partitions ``values`` (integers) of a stored table; others keep their files."""
    places = rows.sparkSession.createDataFrame([(v,) for v in values], f"{column} int").withColumn(PLACE, F.lit(True))
    full = rows.withColumn(PLACE, F.lit(False)).unionByName(places, allowMissingColumns=True)
    (full.hint("rebalance", column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(folder))


def read_partitions(spark: SparkSession, folder: str) -> DataFrame | None:
    """Rows of a table written by :func:`replace_partitions`, or None if there is none yet."""
    if not path_exists(spark, folder):
        return None
    return spark.read.parquet(folder).where(~F.col(PLACE)).drop(PLACE)


def merge_documents(rows: DataFrame, folder: str, owner: str, newer: Sequence[str],
                    documents: DataFrame | None = None, buckets: int = 32) -> None:
    """Put newly loaded rows into a stored table in place of their owners' earlier rows.

    An owner (a match, a team) has the rows of one document. Its rows are
    replaced if the new document is at least as new by the ``newer`` columns,
    which all of its rows carry; other owners' rows stay. ``documents`` names
    the owners of the load where some may have no rows. The table lies in
    ``buckets`` partitions by owner; choose more for a larger table.
    """
    spark = rows.sparkSession
    bucket = F.pmod(F.xxhash64(owner), F.lit(buckets)).cast("int")
    age = F.max(F.struct(*newer))
    loaded = (rows if documents is None else documents).where(F.col(owner).isNotNull()).groupBy(owner).agg(age.alias("_age"))
    touched = sorted(r[0] for r in loaded.select(bucket).distinct().collect())
    merged = rows.where(F.col(owner).isNotNull()).withColumn(BUCKET, bucket)
    stored = read_partitions(spark, folder)
    if stored is not None:
        here = stored.where(F.col(BUCKET).isin(touched))
        ages = here.groupBy(owner).agg(age.alias("_stored_age"))
        winners = loaded.join(ages, owner, "left").where(
            F.col("_stored_age").isNull() | (F.col("_stored_age") <= F.col("_age"))).select(owner)
        merged = here.join(winners, owner, "left_anti").unionByName(merged.join(winners, owner, "left_semi"))
    if touched:
        replace_partitions(merged, folder, BUCKET, touched)


def read_documents(spark: SparkSession, folder: str) -> DataFrame | None:
    """Rows of a table written by :func:`merge_documents`, or None if there is none yet."""
    stored = read_partitions(spark, folder)
    return None if stored is None else stored.drop(BUCKET)


def merging_table(read: Callable[[SparkSession, str], DataFrame], rows: Callable[[DataFrame], DataFrame], name: str,
                  owner: str) -> Callable[[SparkSession, str], DataFrame]:
    """A job that merges ``rows`` of the landed documents into the table ``name`` of their landing folder.

    ``read(spark, base_dir)`` gives the documents, with ``fetched_at``. The
    table keeps what earlier loads from that folder put in; the job returns
    the rows of the owners that are landed now.
    """

    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        landed = read(spark, base_dir)
        found = rows(landed)
        stamped, documents = with_fetch_time(found, landed, owner)
        folder = table_folder(spark, f"{name}-{hashlib.sha256(base_dir.encode()).hexdigest()[:12]}")
        merge_documents(stamped, folder, owner, ["fetched_at"], documents)
        stored = read_documents(spark, folder)
        if stored is None:
            return found
        return stored.join(documents.select(owner), owner, "left_semi").select(*found.columns)

    job.__doc__ = f"Merge the documents under ``base_dir`` into the table ``{name}`` and return their rows."
    return job


def with_fetch_time(rows: DataFrame, documents: DataFrame, owner: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` with the time their owner's newest document was fetched, and these times per owner."""
    if "fetched_at" in rows.columns:
        return rows, rows.groupBy(owner).agg(F.max("fetched_at").alias("fetched_at"))
    times = documents.groupBy(owner).agg(F.max("fetched_at").alias("fetched_at"))
    return rows.join(times, owner), times


# Options that make a CSV export read back to exactly the same rows: keep
# surrounding spaces, quote with doubled quotes (RFC 4180), keep microseconds.
# Nulls are written as empty fields and empty strings as "" (Spark's defaults).
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}
# Reading back: fields may span lines, an unquoted empty field is null and a
# quoted empty field is an empty string (the null marker is a control character
# that plain text does not contain).
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "nullValue": "\u0001"}


def write_csv(df: DataFrame, target_dir: str) -> None:
    """Write a folder of header-bearing CSV part files, replacing the folder's content."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(target_dir)


def read_csv(spark: SparkSession, source_dir: str, schema) -> DataFrame:
    """Read a CSV export written by :func:`write_csv` back with its schema."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(source_dir)
