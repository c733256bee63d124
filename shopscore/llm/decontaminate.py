"""Find benchmark passages in documents by greedy string tiling.

A document and a benchmark item that share a phrase of a few words are joined
on its hash. Shared phrases in a row grow into matches; the longest are marked
first, and no word is marked twice. The share of the item's words under such
tiles tells how much of it the document holds, in whatever order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscore.llm.text import pieces
from shopscore.session import cut_lineage
from shopscore.sources.tables import read_table

#: ASCII letters and digits in lower case; other ASCII characters separate words.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
BASE = 0x9E3779B97F4A7C15
SEGMENT_WORDS = 1 << 16
#: A bitmap of fixed size says which phrases can occur in the benchmark.
BITMAP_BITS = 1 << 24
BUCKET_BITS = 1 << 15
#: Letters of scripts that write words without spaces between them.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse, modulo 2**64."""
    return tuple(np.multiply.accumulate(np.array([1] + [b] * (length - 1), np.uint64))
                 for b in (BASE, pow(BASE, -1, 1 << 64)))


def phrase_hashes(text: bytes | None, phrase_words: int) -> tuple[int, np.ndarray]:
    """Number of words in a text, and the rolling (Karp-Rabin) hash of every phrase in it.

    One running sum over the bytes gives each phrase's hash by a subtraction.
    Long texts are taken in overlapping segments.
    """
    words = (text or b"").translate(WORD_BYTES).split()
    found = [np.zeros(0, np.uint64)]
    for at in range(0, len(words) - phrase_words + 1, SEGMENT_WORDS):
        own = words[at:at + SEGMENT_WORDS + phrase_words - 1]
        data = np.frombuffer(b" ".join(own), np.uint8).astype(np.uint64)
        power, inverse = _powers(1 << max(16, int(len(data)).bit_length()))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(data * power[:len(data)], dtype=np.uint64)])
        ends = np.cumsum(np.fromiter(map(len, own), np.int64, len(own)) + 1) - 1
        starts = np.concatenate([[0], ends[:-1] + 1])[:len(own) - phrase_words + 1]
        found.append((sums[ends[phrase_words - 1:]] - sums[starts]) * inverse[starts])
    hashes = np.concatenate(found)
    return len(words), hashes ^ (hashes >> np.uint64(29))


def greedy_tiles(doc_at: np.ndarray, item_at: np.ndarray, phrase_words: int) -> list[tuple[int, int, int]]:
    """Tiles (place in the document, place in the item, words), longest first, from shared phrases.

    ``doc_at`` and ``item_at`` are the places of each shared phrase. Ties go to
    the match that comes first in the item, then in the document.
    """
    order = np.lexsort((item_at, item_at - doc_at))
    p, q = doc_at[order], item_at[order]
    used_p, used_q, tiles = np.zeros(p.max() + phrase_words + 1, bool), np.zeros(q.max() + phrase_words + 1, bool), []
    while True:
        taken_p, taken_q = (np.concatenate([[0], np.cumsum(u)]) for u in (used_p, used_q))
        free = (taken_p[p + phrase_words] == taken_p[p]) & (taken_q[q + phrase_words] == taken_q[q])
        p, q = p[free], q[free]
        if not len(p):
            return tiles
        new = np.concatenate([[True], (np.diff(p) != 1) | (np.diff(q) != 1)])
        first = np.flatnonzero(new)
        length = np.diff(np.append(first, len(p))) + phrase_words - 1
        longest = first[length == length.max()]
        for at in longest[np.lexsort((p[longest], q[longest]))]:
            a, b, n = int(p[at]), int(q[at]), int(length.max())
            if not used_p[a:a + n].any() and not used_q[b:b + n].any():
                used_p[a:a + n] = used_q[b:b + n] = True
                tiles.append((a, b, n))


def _words_apart(text: Column) -> Column:
    """A text as bytes, in upper case, with letters of scripts that don't part words standing alone.

    Letters are compared in upper case, as some differ in lower case only (``ß`` and ``ss``).
    """
    return F.regexp_replace(F.upper(text), UNSPACED, " $0 ").cast("binary")


def _phrases(text: Column, lengths: list[int], possible: np.ndarray | None = None) -> Column:
    """Array of (place, length, hash) of the phrases of some lengths in a text; only possible ones if given."""

    @F.arrow_udf("array<struct<at:int,length:int,hash:long>>")
    def find(texts: pa.Array) -> pa.Array:
        counts, places, sizes, hashes = [0], [], [], []
        for text in chain.from_iterable(some.to_pylist() for some in pieces(texts)):
            counts.append(0)
            for length in lengths:
                found = phrase_hashes(text, length)[1] + np.uint64(length)
                at = np.arange(len(found)) if possible is None else np.flatnonzero(
                    possible[(found % np.uint64(BITMAP_BITS)).astype(np.int64)])
                counts[-1] += len(at)
                places.append(at)
                sizes.append(np.full(len(at), length))
                hashes.append(found[at].view(np.int64))
        none = np.zeros(0, np.int64)
        flat = pa.StructArray.from_arrays(
            [pa.array(np.concatenate([none, *places]), pa.int32()), pa.array(np.concatenate([none, *sizes]), pa.int32()),
             pa.array(np.concatenate([none, *hashes]))], ["at", "length", "hash"])
        return pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), flat)

    return find(_words_apart(text))


def _item_phrases(benchmark: DataFrame, phrase_words: int, min_cover: float) -> DataFrame:
    """Phrases of every item (``item_id``, ``words``, ``length``, ``item_at``, ``hash``) and whether each is ``telling``.

    Items that share a template share its phrases. An item's most common
    phrases, as long as they cover less of it than ``min_cover``, prove nothing
    alone: whoever holds enough of the item also holds one of the others. Only
    those are telling.
    """

    @F.arrow_udf("int")
    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array([phrase_hashes(t, 1)[0] for t in texts.to_pylist()], pa.int32())

    sized = benchmark.select("item_id", "text", count_words(_words_apart(F.col("text"))).alias("words"))
    found = sized.where("words > 0").select(
        "item_id", "words", F.explode(_phrases(F.col("text"), list(range(1, phrase_words + 1)))).alias("phrase")).select(
        "item_id", "words", "phrase.length", F.col("phrase.at").alias("item_at"), "phrase.hash").where(
        F.col("length") == F.least("words", F.lit(phrase_words))).distinct()
    known = cut_lineage(found)
    common = known.groupBy("hash").agg(F.count_distinct("item_id").alias("items"))

    def judge(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["items", "hash", "item_at"], ascending=[False, True, True])
        length, words = int(rows["length"].iloc[0]), int(rows["words"].iloc[0])
        first = np.full(words, len(rows))
        for ahead in range(length):
            np.minimum.at(first, np.minimum(rows["item_at"].to_numpy() + ahead, words - 1), np.arange(len(rows)))
        covered = np.cumsum(np.bincount(first, minlength=len(rows) + 1))[:len(rows)]
        return rows.assign(telling=covered / words >= min_cover).drop(columns="items")

    kind = dict(known.dtypes)["item_id"]
    return cut_lineage(known.join(common, "hash").select(*known.columns, "items").groupBy("item_id", "words").applyInPandas(
        judge, f"item_id {kind}, words int, length int, item_at int, hash long, telling boolean"))


def _possible(phrases: DataFrame) -> np.ndarray:
    """Which of ``BITMAP_BITS`` hash remainders occur: at most 2 MB, however large the benchmark is."""
    at = F.pmod("hash", F.lit(BITMAP_BITS))
    buckets = phrases.groupBy(F.floor(at / BUCKET_BITS).alias("bucket")).agg(
        F.bitmap_construct_agg(at % BUCKET_BITS).alias("bits")).collect()
    bitmap = np.zeros((BITMAP_BITS // BUCKET_BITS, BUCKET_BITS // 8), np.uint8)
    for row in buckets:
        bitmap[row["bucket"]] = np.frombuffer(row["bits"], np.uint8)
    return np.unpackbits(bitmap.ravel(), bitorder="little").astype(bool)


def find_leaks(docs: DataFrame, benchmark: DataFrame, phrase_words: int = 5, min_cover: float = 0.6) -> DataFrame:
    """Benchmark items of which a document holds at least ``min_cover``.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``. Case and punctuation don't count. Returns ``doc_id``,
    ``item_id``, ``cover`` (0 to 1) and ``tiles`` (places in document and item,
    and length, in words). An item shorter than a phrase is one phrase of its
    own length. In scripts without spaces every letter is a word. Null and
    empty texts match nothing, nor do documents without an id. Rows that share
    an id are judged as one. Empty
    tables give an empty result.

    Documents are read once; only phrases that the benchmark's bitmap allows
    leave the scan, and only those that tell items apart make a pair.
    """
    items = _item_phrases(benchmark, phrase_words, min_cover)
    lengths = sorted(r[0] for r in items.select("length").distinct().collect())
    seeds = cut_lineage(docs.select("doc_id", F.explode(_phrases(F.col("text"), lengths, _possible(items))).alias(
        "phrase")).select("doc_id", F.col("phrase.at").alias("doc_at"), "phrase.hash"))
    suspects = seeds.join(items.where("telling").select("hash", F.col("item_id").alias("suspect")), "hash").select(
        "doc_id", "suspect").distinct()
    same_item = F.col("item_id").eqNullSafe(F.col("suspect")) & (F.col("hash") == F.col("seed"))
    pairs = (seeds.withColumnRenamed("hash", "seed").join(suspects, "doc_id").join(items.drop("telling"), same_item)
             .groupBy("doc_id", "item_id").agg(F.max("words").alias("words"), F.max("length").alias("length"),
                                               F.collect_list(F.struct("doc_at", "item_at")).alias("shared"))
             .where(F.size(F.array_distinct("shared.item_at")) * F.col("length") >= F.col("words") * min_cover))

    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                places = np.array([(s["doc_at"], s["item_at"]) for s in row.pop("shared")])
                tiles = greedy_tiles(places[:, 0], places[:, 1], row.pop("length"))
                row["cover"] = sum(t[2] for t in tiles) / row.pop("words")
                row["tiles"] = [dict(zip(("doc_at", "item_at", "words"), t, strict=True)) for t in tiles]
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                batch.schema.field("doc_id"), batch.schema.field("item_id"), ("cover", pa.float64()),
                ("tiles", pa.list_(pa.struct([(n, pa.int32()) for n in ("doc_at", "item_at", "words")])))]))

    kinds = dict(pairs.dtypes)
    return pairs.mapInArrow(
        tile, f"doc_id {kinds['doc_id']}, item_id {kinds['item_id']}, cover double, "
              "tiles array<struct<doc_at:int,item_at:int,words:int>>").where(F.col("cover") >= min_cover)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item. Rows without an id stay."""
    leaked = find_leaks(docs, benchmark, **options).select(F.col("doc_id").alias("_leaked")).distinct()
    return docs.join(leaked, F.col("doc_id") == F.col("_leaked"), "left_anti")


def find_leaks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold most of a benchmark item."""
    return find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
