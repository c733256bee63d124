"""Text measures and helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: A word is a run of characters other than the ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def first_words(text: Column, words: Column) -> Column:
    """The text up to the end of its first ``words`` words, white space between them kept."""
    pieces = F.split(text, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    leading = F.when(text.rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    return F.rtrim(F.array_join(F.slice(pieces, F.lit(1), (words + leading).cast("int")), ""))


def pieces(texts: pa.Array, max_bytes: int = 1 << 21) -> Iterator[pa.Array]:
    """Consecutive slices of a batch, each with about ``max_bytes`` of text or a single longer one.

    A batch may hold thousands of long texts; working on slices bounds what a
    worker process holds beside it.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // max_bytes)) + 1
    for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), len(texts)], strict=True):
        if stop > start:
            yield texts.slice(start, stop - start)


@contextmanager
def small_batches(spark: SparkSession, max_bytes: int = 1 << 22) -> Iterator[None]:
    """Pass rows to Python in batches of about ``max_bytes`` for the jobs that run inside the block.

    Spark's default is 10,000 rows or 64 MB a batch. The executor and its Python worker each hold
    several copies of one, and keep that memory for later batches.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(max_bytes))
    try:
        yield
    finally:
        spark.conf.set(name, before)
