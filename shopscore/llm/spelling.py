"""Spelling variants: frequent words one edit apart, by finite-state composition.

Composing the vocabulary's acceptor with a transducer that makes exactly one
edit, and with the acceptor again, accepts just the pairs of words one letter
apart. An accepting path copies letters, edits once and copies the rest. The
copied ends are the same for both words, so the composition falls apart into
partitions: one for every state in which the edit may begin, given by the
letters read before a window of a few letters and those still to be read after
it. Each partition has its own minimal acceptor over the windows that the
vocabulary has there, and as windows are short, no partition can grow large.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscore.session import cut_lineage
from shopscore.sources.tables import read_table

LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Letters in which an edit may fall. With the 90 letters of lower-cased LETTERS, a partition has at most 90^3 + 90^2 windows.
WINDOW = 3
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_words(docs: DataFrame, min_letters: int = 6) -> DataFrame:
    """Every run of at least ``min_letters`` letters in ``docs`` (``doc_id``, ``text``), A-Z lowered.

    Returns ``doc_id`` and ``word``, repeats included. A null text has none.
    """
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run"))
    return runs.where(F.char_length("run") >= min_letters).select(
        "doc_id", F.translate("run", UPPER, LOWER).alias("word"))


class Acceptor:
    """Minimal deterministic acceptor of a set of words: equal remainders share one state."""

    def __init__(self, words: tuple[str, ...]) -> None:
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []
        self._known: dict[tuple, int] = {}
        self.start = self._state(sorted(set(words)))

    def _state(self, rests: list[str]) -> int:
        """The state that accepts exactly ``rests`` (sorted)."""
        after: dict[str, list[str]] = {}
        for rest in rests:
            if rest:
                after.setdefault(rest[0], []).append(rest[1:])
        arcs = {letter: self._state(tails) for letter, tails in after.items()}
        key = (rests[:1] == [""], *arcs.items())
        if key not in self._known:
            self._known[key] = len(self.arcs)
            self.arcs.append(arcs)
            self.final.append(key[0])
        return self._known[key]


def one_edit(edited: bool, left: dict[str, int], right: dict[str, int]) -> Iterator[tuple[str, str, bool]]:
    """Arcs of the one-edit transducer that both acceptors can follow: letter read, letter written, next state."""
    for letter in left.keys() & right.keys():
        yield letter, letter, edited
    if not edited:
        yield from ((a, b, True) for a in left for b in right if a != b)
        yield from ((a, "", True) for a in left)
        yield from (("", b, True) for b in right)


def compose(words: Acceptor) -> set[tuple[str, str]]:
    """All pairs that the acceptor, the one-edit transducer and the acceptor accept in composition."""
    pairs = set()
    paths = [(words.start, False, words.start, "", "")]
    while paths:
        left, edited, right, read, written = paths.pop()
        if edited and words.final[left] and words.final[right]:
            pairs.add((read, written))
        for a, b, after in one_edit(edited, words.arcs[left], words.arcs[right]):
            paths.append((words.arcs[left][a] if a else left, after, words.arcs[right][b] if b else right,
                          read + a, written + b))
    return pairs


@lru_cache(maxsize=1 << 16)
def window_pairs(windows: tuple[str, ...], size: int, following: str) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``windows`` of the pairs one edit apart that belong to this partition.

    A pair can be accepted in several partitions. A replacement counts where
    the windows have their full ``size``, and a letter lost from a run of equal
    ones counts in the partition with the run's last letter; ``following`` is
    the letter behind the windows.
    """
    place = {w: i for i, w in enumerate(windows)}
    own = []
    for a, b in compose(Acceptor(windows)):
        longer, shorter = (a, b) if len(a) >= len(b) else (b, a)
        if len(longer) == size and not (longer[:-1] == shorter and longer[-1] == following):
            own.append((place[a], place[b]))
    left, right = np.array(own, np.int64).reshape(-1, 2).T
    return left, right


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All ordered pairs of words exactly one inserted, deleted or replaced letter apart.

    ``vocabulary`` has distinct words with their ``id`` and ``n``. Returns
    ``id``, ``n``, ``near_id`` and ``near_n``, each pair once.
    """
    length = F.char_length("word")
    # A word is the longer one of a pair, or the shorter one whose partner has one letter more.
    places = (vocabulary.withColumn("longer", F.explode(F.array(length, length + 1)))
              .withColumn("at", F.explode(F.sequence(F.lit(0), F.col("longer") - 1, F.lit(WINDOW))))
              .withColumn("size", F.least(F.lit(WINDOW), F.col("longer") - F.col("at"))))
    own = F.col("size") - F.col("longer") + length
    rest = F.substring("word", F.col("at") + own + 1, length)
    windows = places.select(
        F.xxhash64("longer", "at", F.substring("word", F.lit(1), F.col("at"))).alias("head"),
        F.xxhash64("longer", "at", rest).alias("tail"), F.substring("word", F.col("at") + 1, own).alias("window"),
        "size", F.substring(rest, 1, 1).alias("following"), "id", "n")

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held is not None else table
            bounds = _bounds(table)
            yield from _partition_pairs(table, bounds[:-1])
            held = table.slice(int(bounds[-2]))
        if held is not None:
            yield from _partition_pairs(held, _bounds(held))

    return windows.repartition("head", "tail").sortWithinPartitions("head", "tail", "window").mapInArrow(
        pairs, "id long, n long, near_id long, near_n long")


def _bounds(table: pa.Table) -> np.ndarray:
    """First row of every partition in a sorted table, and its end."""
    head, tail = table["head"].to_numpy(), table["tail"].to_numpy()
    return np.concatenate([[0], np.flatnonzero((np.diff(head) != 0) | (np.diff(tail) != 0)) + 1, [len(head)]])


def _partition_pairs(table: pa.Table, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Pairs of the partitions between ``bounds``; a lone window has none."""
    shared = np.flatnonzero(np.diff(bounds) > 1)
    windows, sizes, following = (table[c].combine_chunks() for c in ("window", "size", "following"))
    lefts, rights = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for start, stop in zip(bounds[shared].tolist(), bounds[shared + 1].tolist(), strict=True):
        left, right = window_pairs(tuple(windows[start:stop].to_pylist()), sizes[start].as_py(),
                                   following[start].as_py())
        lefts.append(left + start)
        rights.append(right + start)
    left, right = np.concatenate(lefts), np.concatenate(rights)
    ids, counts = table["id"].to_numpy(), table["n"].to_numpy()
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[left], counts[left], ids[right], counts[right])],
                                     ["id", "n", "near_id", "near_n"])


def group_spellings(words: DataFrame, min_letters: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Spelling groups of the frequent words among the rows of ``words`` (``word``).

    Words have at least ``min_letters`` letters and ``min_count`` rows (``n``).
    Two are near if they are one inserted, deleted or replaced letter apart. A
    word is a variant of its most frequent near word (``form``; ties go to the
    first in code-point order) if that is at least ``ratio`` (above 1) times as
    frequent. ``root`` is the end of the chain of forms, the word itself if it
    has none. Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and
    ``form_n``. Null words are ignored; an empty table gives an empty result.
    Words are told apart by 64-bit hashes while pairs are formed.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1, or forms could lead back to themselves")
    vocabulary = cut_lineage(words.where(F.char_length("word") >= min_letters).groupBy("word")
                             .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)
                             .withColumn("id", F.xxhash64("word")))
    pairs = cut_lineage(near_words(vocabulary))
    near = pairs.groupBy("id").agg(F.count(F.lit(1)).alias("n_near"))
    larger = pairs.where(F.col("near_n") >= ratio * F.col("n")).select("id", "near_id")
    names = vocabulary.select(F.col("id").alias("near_id"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    forms = larger.join(names, "near_id").groupBy("id").agg(
        F.min(F.struct((-F.col("form_n")).alias("order"), "form", "near_id")).alias("best")).select(
        "id", "best.form", (-F.col("best.order")).alias("form_n"), F.col("best.near_id").alias("form_id"))
    forms = cut_lineage(forms)
    return (vocabulary.join(near, "id", "left").join(forms.drop("form_id"), "id", "left")
            .join(_roots(forms, vocabulary, min_count, ratio), "id", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))


def _roots(forms: DataFrame, vocabulary: DataFrame, min_count: int, ratio: int) -> DataFrame:
    """Last word of every chain of forms (``id``, ``root``).

    Frequencies grow by ``ratio`` with every step, which bounds the length of a
    chain; each pass doubles the steps taken.
    """
    most = vocabulary.agg(F.max("n")).first()[0] or min_count
    steps = math.log(max(1.0, most / min_count), ratio)
    ends = forms.select("id", F.col("form_id").alias("end"), F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1.0, steps)))):
        onward = ends.select(F.col("id").alias("end"), F.col("end").alias("_end"), F.col("root").alias("_root"))
        ends = cut_lineage(ends.join(onward, "end", "left").select(
            "id", F.coalesce("_end", "end").alias("end"), F.coalesce("_root", "root").alias("root")))
    return ends.select("id", "root")


def group_spellings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spelling groups of the words in all documents."""
    return group_spellings(text_words(read_table(spark, base_dir, "documents")))
