"""Fill-in-the-middle examples: a text cut in three, with its middle moved to the end.

A text is indexed by blocks of a fixed number of bytes. A Fenwick tree over the
blocks holds how many units (code points or words) and code points begin in
each. A cut after k units descends the tree by powers of two to its block and
looks for the exact place only there, however long the text is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscore.llm.text import pieces
from shopscore.sources.tables import read_table

BLOCK_BYTES = 512
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
RESULT = "struct<n:long,form:string,prefix_chars:long,middle_chars:long,output:string>"


def fenwick(counts: np.ndarray) -> np.ndarray:
    """Fenwick tree over the rows of ``counts``: row i sums the rows that end with i, as many as i's lowest bit."""
    total = np.concatenate([np.zeros((1, counts.shape[1]), np.int64), np.cumsum(counts, axis=0)])
    i = np.arange(1, len(total))
    return total[i] - total[i - (i & -i)]


class TextIndex:
    """Finds the byte at which a text's unit of a given number begins.

    Units are ``code_point`` or ``word``. A word unit reaches to the next
    word, so all units together are the text; white space before the first
    word belongs to it.
    """

    def __init__(self, data: bytes, unit: str = "code_point") -> None:
        raw = np.frombuffer(data, np.uint8)
        points = (raw & 0xC0) != 0x80
        if unit == "word":
            space = (raw == 32) | ((raw >= 9) & (raw <= 13))
            units = ~space & np.concatenate([[True], space])[:-1]
            first = np.flatnonzero(units)[:1]
            units[first], units[:1] = False, True
        else:
            units = points
        self.size, self.marks = len(raw), np.stack([units, points], axis=1)
        starts = np.arange(0, len(raw), BLOCK_BYTES)
        counts = np.add.reduceat(self.marks, starts, axis=0, dtype=np.int64) if len(raw) else np.zeros((0, 2), np.int64)
        self.units, self.points = counts.sum(axis=0).tolist()
        self.tree = fenwick(counts).tolist()

    def cut(self, units: int) -> tuple[int, int]:
        """Byte offset behind the first ``units`` units, and the number of code points before it."""
        if units >= self.units:
            return self.size, self.points
        block, before, points = 0, 0, 0
        step = 1 << len(self.tree).bit_length()
        while step := step >> 1:
            if block + step <= len(self.tree) and before + self.tree[block + step - 1][0] <= units:
                block += step
                before += self.tree[block - 1][0]
                points += self.tree[block - 1][1]
        here = self.marks[block * BLOCK_BYTES:(block + 1) * BLOCK_BYTES]
        place = int(np.flatnonzero(here[:, 0])[units - before])
        return block * BLOCK_BYTES + place, points + int(np.count_nonzero(here[:place, 1]))


def move_middle(data: bytes, draws: tuple[int, int, int, int], plain_from: int, suffix_first: int,
                unit: str = "code_point") -> dict:
    """One text as a fill-in-the-middle example; see :func:`fill_middle`."""
    index = TextIndex(data, unit)
    first, second, keep, order = draws
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    if not data or keep % 100 >= plain_from or any(m in data for m in marks):
        return {"n": index.units, "form": "plain", "prefix_chars": None, "middle_chars": None, "output": data}
    low, high = sorted((first % (index.units + 1), second % (index.units + 1)))
    (a, before), (b, until) = index.cut(low), index.cut(high)
    prefix, suffix = marks[0] + data[:a], marks[1] + data[b:]
    form = "spm" if order % 100 < suffix_first else "psm"
    return {"n": index.units, "form": form, "prefix_chars": before, "middle_chars": until - before,
            "output": (suffix + prefix if form == "spm" else prefix + suffix) + marks[2] + data[a:b]}


def fill_middle(docs: DataFrame, seed: int = 1, percent: int = 90, suffix_first_percent: int = 20,
                unit: str = "code_point") -> DataFrame:
    """Fill-in-the-middle form of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n`` (units), ``form``, ``prefix_chars`` and
    ``middle_chars`` (code points) and ``output``. Two draws from the seed and
    the id place the cuts; others leave ``100 - percent`` texts in a hundred
    ``plain`` and put the suffix first (``spm``) in some of the rest. Null and
    empty texts, and texts that hold one of the marks, stay plain. Rows with
    equal ids draw alike; a null id draws as an empty one. An empty table
    gives an empty result.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)]

    @F.arrow_udf(RESULT)
    def move(texts: pa.Array, one: pa.Array, two: pa.Array, three: pa.Array, four: pa.Array) -> pa.Array:
        numbers = zip(*(d.to_pylist() for d in (one, two, three, four)), strict=True)
        kind = pa.struct([("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                          ("middle_chars", pa.int64()), ("output", pa.binary())])
        made = [pa.array([move_middle(text or b"", next(numbers), percent, suffix_first_percent, unit)
                          for text in some.to_pylist()], kind) for some in pieces(texts)]
        rows = pa.concat_arrays([pa.array([], kind), *made])
        return pa.StructArray.from_arrays([*rows.flatten()[:4], rows.field("output").cast(pa.string())],
                                          [f.name for f in kind])

    return docs.select("doc_id", move(F.col("text").cast("binary"), *draws).alias("made")).select("doc_id", "made.*")


def restore_text(output: Column, form: Column) -> Column:
    """The original text of a fill-in-the-middle example."""
    def part(mark: str, end: str | None = None) -> Column:
        rest = F.substring_index(output, mark, -1)
        return F.substring_index(rest, end, 1) if end else rest

    return (F.when(form == "psm", F.concat(part(PREFIX, SUFFIX), part(MIDDLE), part(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(part(PREFIX, MIDDLE), part(MIDDLE), part(SUFFIX, PREFIX)))
            .otherwise(output))


def fill_middle_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cuts of every document, with digests of the example and of the text restored from it."""
    made = fill_middle(read_table(spark, base_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                       F.sha2(restore_text(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"))
