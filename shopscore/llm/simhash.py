"""Near-duplicate groups by SimHash fingerprints, linked through a binary trie self-join.

Distinct fingerprints are the leaves of a trie over their bits. The join walks
pairs of trie nodes together, adds up the bits in which their paths differ and
drops a pair as soon as the sum exceeds the budget. The top of the trie is
spread over the cluster; the rest is walked within each partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscore.llm.components import connected_components
from shopscore.session import cut_lineage
from shopscore.sources.tables import read_table

#: The trie is walked once per quarter of the fingerprint, with that quarter on top.
QUARTERS = 4
TOP_BITS = 64 // QUARTERS
LOW_MASK = np.uint64((1 << (64 - TOP_BITS)) - 1)
#: Node pairs with at most this many leaf pairs are compared directly.
FEW_PAIRS = 32
PAIRS_AT_ONCE = 1 << 21


def simhash(data: bytes | None, shingle_words: int) -> int:
    """64-bit fingerprint of a UTF-8 text, as a signed integer.

    Words are split at ASCII white space and A-Z are lowered. A bit is set if
    it is set in over half of the shingles' XXH64 values (seed 42). A shorter
    text is one shingle; a text without words gives 0.
    """
    words = (data or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(words))
    spans = zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 15):
        part = hashes[at:at + (1 << 15)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def simhash_column(text: Column, shingle_words: int = 4) -> Column:
    """Fingerprint column of a text column, computed in Arrow batches."""

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t, shingle_words) for t in texts.to_pylist()], pa.int64())

    return fingerprint(text.cast("binary"))


def _union(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the label sets of each pair; a set's label is its smallest member."""
    while True:
        x, y = label[a], label[b]
        differ = x != y
        if not differ.any():
            return
        a, b, x, y = a[differ], b[differ], x[differ], y[differ]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label[:] = label[label]


def walk_trie(visitors: np.ndarray, spent: np.ndarray, homes: np.ndarray, home_at: np.ndarray,
              max_bits: int) -> np.ndarray:
    """Labels that join visitors whose paths differ from a home path in few enough bits.

    ``visitors`` and ``homes`` are sorted paths; a visitor has already
    ``spent`` bits on its way to the top node. ``home_at`` is each home's
    index among the visitors. Returns one label per visitor.
    """
    label = np.arange(len(visitors))
    for used in np.unique(spent):
        own = np.flatnonzero(spent == used)
        v, h = visitors[own], homes
        tops = np.intersect1d(v >> np.uint64(64 - TOP_BITS), h >> np.uint64(64 - TOP_BITS)) << np.uint64(64 - TOP_BITS)
        ranges = [np.searchsorted(v, tops), np.searchsorted(v, tops | LOW_MASK, "right"),
                  np.searchsorted(h, tops), np.searchsorted(h, tops | LOW_MASK, "right")]
        pairs = np.stack([*ranges, np.full(len(tops), int(used))])
        for bit in range(63 - TOP_BITS, -2, -1):
            few = ((pairs[1] - pairs[0]) * (pairs[3] - pairs[2]) <= FEW_PAIRS) | (bit < 0)
            _compare(label, v, own, h, home_at, pairs[:, few], max_bits - int(used))
            pairs = pairs[:, ~few]
            if not pairs.shape[1]:
                break
            halves = []
            for paths, lo, hi in ((v, pairs[0], pairs[1]), (h, pairs[2], pairs[3])):
                ones = np.concatenate([[0], np.cumsum((paths >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
                halves.append((lo, hi - (ones[hi] - ones[lo]), hi))
            (a, b, c), (d, e, f) = halves
            pairs = np.concatenate([np.stack([a, b, d, e, pairs[4]]), np.stack([b, c, e, f, pairs[4]]),
                                    np.stack([a, b, e, f, pairs[4] + 1]), np.stack([b, c, d, e, pairs[4] + 1])], axis=1)
            pairs = pairs[:, (pairs[1] > pairs[0]) & (pairs[3] > pairs[2]) & (pairs[4] <= max_bits)]
    return label


def _compare(label: np.ndarray, v: np.ndarray, own: np.ndarray, h: np.ndarray, home_at: np.ndarray,
             pairs: np.ndarray, low_budget: int) -> None:
    """Compare all leaves below each node pair, a bounded number at once, and join those within the budget."""
    width = pairs[3] - pairs[2]
    rows = np.repeat(np.arange(pairs.shape[1]), pairs[1] - pairs[0])
    left = np.arange(len(rows)) - np.repeat(np.cumsum(pairs[1] - pairs[0]) - pairs[1], pairs[1] - pairs[0])
    wide, low = width[rows], pairs[2][rows]
    ends = np.cumsum(wide)
    at = 0
    while at < len(rows):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + PAIRS_AT_ONCE)))
        n = wide[at:to]
        i = np.repeat(left[at:to], n)
        j = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low[at:to], n)
        near = np.bitwise_count((v[i] ^ h[j]) & LOW_MASK) <= low_budget
        _union(label, own[i[near]], home_at[j[near]])
        at = to


def _top_masks(bits: int) -> list[int]:
    """Values with at most ``bits`` set bits, as wide as the top of the trie."""
    return [sum(1 << b for b in chosen) for k in range(bits + 1) for chosen in combinations(range(TOP_BITS), k)]


def link_fingerprints(fingerprints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints at most ``max_bits`` bits apart.

    ``fingerprints`` has distinct ``fingerprint`` values with an id ``node``.
    Two values within the budget differ in at most a quarter of it (rounded
    down) in one of their quarters. So each quarter takes its turn on top of
    the trie, where a value visits only the top nodes that near its own. Every
    partition returns links that span its groups, not all pairs.
    """
    masks = F.array(*[F.lit(m) for m in _top_masks(max_bits // QUARTERS)])
    turned = fingerprints.withColumn("turn", F.explode(F.array(*[F.lit(i) for i in range(QUARTERS)]))).select(
        "node", "turn", F.expr(f"shiftleft(fingerprint, turn * {TOP_BITS}) | "
                               f"shiftrightunsigned(fingerprint, (64 - turn * {TOP_BITS}) % 64)").alias("path"))
    own_top = F.shiftrightunsigned("path", 64 - TOP_BITS)
    visits = (turned.withColumn("mask", F.explode(masks))
              .withColumn("top", own_top.bitwiseXOR(F.col("mask")))
              .where(F.col("top") >= own_top)
              .select("node", "turn", "top", "path", F.bit_count("mask").alias("spent")))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        received = list(batches)
        if not received:
            return
        rows = pa.Table.from_batches(received)
        turn, node = rows["turn"].to_numpy(), rows["node"].to_numpy()
        path = rows["path"].to_numpy().view(np.uint64) & LOW_MASK | (
            rows["top"].to_numpy().astype(np.uint64) << np.uint64(64 - TOP_BITS))
        spent = rows["spent"].to_numpy()
        for t in range(QUARTERS):
            here = np.flatnonzero(turn == t)
            here = here[np.argsort(path[here], kind="stable")]
            home_at = np.flatnonzero(spent[here] == 0)
            label = walk_trie(path[here], spent[here], path[here][home_at], home_at, max_bits)
            moved = np.flatnonzero(label != np.arange(len(label)))
            yield pa.RecordBatch.from_arrays([pa.array(node[here][moved]), pa.array(node[here][label[moved]])],
                                             ["a", "b"])

    return visits.repartition("turn", "top").mapInArrow(walk, "a long, b long")


def simhash_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Near-duplicate group of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``fingerprint`` (long) and ``component_id``, the
    smallest id reachable over links of at most ``max_bits`` differing bits.
    Null, empty and blank texts share the fingerprint 0. Equal fingerprints are
    reduced to one before they are linked. Rows whose group has no id get a
    null component. An empty table gives an empty result.
    """
    prints = cut_lineage(docs.select("doc_id", simhash_column(F.col("text"), shingle_words).alias("fingerprint")))
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    known = cut_lineage(nodes)
    groups = connected_components(link_fingerprints(known.where("node is not null"), max_bits))
    labels = known.join(groups, "node", "left").select(
        F.col("fingerprint").alias("_print"), F.coalesce("component", "node").alias("component_id"))
    return prints.join(labels, F.col("fingerprint") == F.col("_print")).select(
        "doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without the near copies: of each group, the document with the smallest id stays.

    Rows that share an id stay or go together; rows without an id stay.
    """
    copies = simhash_groups(docs, **options).where("doc_id <> component_id").select(F.col("doc_id").alias("_copy"))
    return docs.join(copies.distinct(), F.col("doc_id") == F.col("_copy"), "left_anti")


def simhash_groups_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of every document, fingerprints in hexadecimal."""
    groups = simhash_groups(read_table(spark, base_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
