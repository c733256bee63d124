"""Documents that arrive as JSON text: good ones are read with a declared schema, broken ones set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt"


def read_text_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One row per text file in ``folder``: its ``path`` and whole ``text``."""
    return spark.read.text(folder, wholetext=True).select(F.col("_metadata.file_path").alias("path"),
                                                         F.col("value").alias("text"))


def parse_documents(landed: DataFrame, schema: T.StructType, required: dict[str, str]) -> DataFrame:
    """Add the parsed ``document`` and its ``problem`` to rows with a ``text``.

    ``problem`` is ``not_json`` where the text isn't one complete JSON object,
    the value of ``required`` for the first of its keys that the object lacks,
    ``wrong_types`` where a value doesn't fit the schema, and otherwise null. A
    document with a problem is null. Line breaks, the order of fields and
    fields outside the schema don't matter.
    """
    keys = F.json_object_keys("text")
    lenient = T.StructType([*schema.fields, T.StructField(CORRUPT, T.StringType())])
    parsed = landed.withColumn("_keys", keys).withColumn(
        "_parsed", F.from_json("text", lenient, {"columnNameOfCorruptRecord": CORRUPT}))
    problem = F.when(F.col("_keys").isNull(), "not_json")
    for key, name in required.items():
        problem = problem.when(~F.array_contains("_keys", key), name)
    problem = problem.when(F.col("_parsed")[CORRUPT].isNotNull(), "wrong_types")
    return parsed.withColumn("problem", problem).withColumn("document", F.when(
        F.col("problem").isNull(), F.struct(*[F.col("_parsed")[f.name].alias(f.name) for f in schema]))).drop(
        "_keys", "_parsed")
