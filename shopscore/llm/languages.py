"""Languages of texts by multilingual mixture inference.

A text is a mixture of languages. Every language is a letter model: the chance
of a letter after the two before it, learned from labelled documents.
Expectation-maximisation estimates how much of a text each language wrote, and
languages are added to a text's set while they raise its likelihood by more
than a penalty. A few borrowed words so don't count as a second language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscore.llm.text import pieces
from shopscore.sources.tables import read_table

#: Letter sequences are counted in a table of this many cells per language.
CELL_BITS = 17
CELLS = 1 << CELL_BITS
#: Weight of the shorter context in a letter's chance, and the chance of a letter never seen.
BACKOFF, UNSEEN = 2.0, 1 / 64
#: A single word counts at most this much (natural logarithm) against a language.
WORST_WORD = -30.0
EM_STEPS = 25
UNDETERMINED = "und"


def letter_words(texts: pa.Array) -> pa.ListArray:
    """The lower-cased runs of letters in every text; a null text has none."""
    letters = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"\PL+", " ")
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(letters))
    flat = words.flatten()
    filled = pc.not_equal(flat, "")
    places = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    offsets = words.offsets.to_numpy()
    return pa.ListArray.from_arrays(pa.array(places[offsets - offsets[0]], pa.int32()), flat.filter(filled))


def _cells(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Table cells of every letter in its contexts, and where each word begins.

    One row per letter and word end. Its columns are the cells of the letter
    after two letters, of these two, of the letter after one, and of that one.
    """
    text = np.frombuffer((" " + " ".join(words.to_pylist()) + " ").encode("utf-32-le"), "<u4").astype(np.uint64)
    last, before = text[1:], text[:-1]
    earlier = np.where(before == 32, np.uint64(32), np.concatenate([[np.uint64(32)], text[:-2]]))
    base = np.uint64(0x110000)
    keys = np.stack([(earlier * base + before) * base + last, earlier * base + before,
                     before * base + last, before], axis=1)
    keys = keys * np.uint64(4) + np.arange(4, dtype=np.uint64)
    keys ^= keys >> np.uint64(29)
    cells = (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - CELL_BITS)
    return cells.astype(np.int64), np.flatnonzero(before == 32)


def count_letters(docs: DataFrame) -> DataFrame:
    """Letter statistics of every language over all rows of ``docs`` (``lang``, ``text``).

    Returns ``lang``, ``cell`` and ``n``. Each task adds up its own rows first.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[str, np.ndarray] = {}
        for batch in batches:
            at = 0
            for some in pieces(batch.column("text")):
                words = letter_words(some)
                langs = batch.column("lang").slice(at, len(some)).dictionary_encode()
                at += len(some)
                coded = words.flatten().dictionary_encode()
                if not len(coded):
                    continue
                cells, starts = _cells(coded.dictionary)
                sizes = np.diff(np.append(starts, len(cells)))
                owner = np.repeat(langs.indices.to_numpy(), np.diff(words.offsets.to_numpy()))
                for i, lang in enumerate(langs.dictionary.to_pylist()):
                    times = np.bincount(coded.indices.to_numpy()[owner == i], minlength=len(coded.dictionary))
                    weight = np.repeat(np.repeat(times, sizes), cells.shape[1])
                    table = tables.setdefault(lang, np.zeros(CELLS))
                    table += np.bincount(cells.ravel(), weight, CELLS)
        for lang, table in tables.items():
            used = np.flatnonzero(table)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()),
                 pa.array(table[used].astype(np.int64))], ["lang", "cell", "n"])

    counted = docs.select("lang", "text").mapInArrow(count, "lang string, cell int, n long")
    return counted.groupBy("lang", "cell").agg(F.sum("n").alias("n"))


@dataclass
class LanguageModel:
    """Letter counts of every learned language: one row per cell, one column per language."""

    languages: list[str]
    counts: np.ndarray

    def word_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Log-likelihood of every word in every language."""
        cells, starts = _cells(words)
        triple, pair, double, single = (self.counts[cells[:, i]] for i in range(4))
        shorter = (double + BACKOFF * UNSEEN) / (single + BACKOFF)
        return np.add.reduceat(np.log((triple + BACKOFF * shorter) / (pair + BACKOFF)), starts, axis=0)

    def mixtures(self, texts: pa.Array, penalty: float) -> np.ndarray:
        """Share of every language in every text; all zero where a text has no letter."""
        shares = np.zeros((len(texts), len(self.languages)))
        words = letter_words(texts)
        coded = words.flatten().dictionary_encode()
        if not len(coded) or not self.languages:
            return shares
        fit = self.word_likelihoods(coded.dictionary)
        fit = np.exp(np.maximum(fit - fit.max(axis=1, keepdims=True), WORST_WORD))
        lengths = np.diff(words.offsets.to_numpy())
        filled = np.flatnonzero(lengths)
        key, times = np.unique(np.repeat(np.arange(len(filled)), lengths[filled]) * len(fit)
                               + coded.indices.to_numpy(), return_counts=True)
        shares[filled] = choose_languages(key // len(fit), fit[key % len(fit)], times.astype(float), penalty)
        return shares


def _estimate(text: np.ndarray, fit: np.ndarray, times: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation of the shares from a start in which excluded languages are zero.

    ``text`` numbers the texts from 0 in ascending order; every row is a word
    of one. Returns the shares and each text's log-likelihood.
    """
    starts = np.searchsorted(text, np.arange(len(shares)))
    words = np.add.reduceat(times, starts)[:, None]
    for _ in range(EM_STEPS):
        part = fit * shares[text]
        part *= (times / part.sum(axis=1))[:, None]
        shares = np.add.reduceat(part, starts, axis=0) / words
    return shares, np.add.reduceat(times * np.log((fit * shares[text]).sum(axis=1)), starts)


def choose_languages(text: np.ndarray, fit: np.ndarray, times: np.ndarray, penalty: float) -> np.ndarray:
    """Shares of the chosen languages of every text.

    Languages are tried in the order of their shares in a mixture of all of
    them. One more is taken if it raises the log-likelihood by more than
    ``penalty`` times the logarithm of the number of words; a text's set is
    closed at the first that doesn't.
    """
    n, languages = text[-1] + 1, fit.shape[1]
    words = np.bincount(text, times)
    everything, _ = _estimate(text, fit, times, np.full((n, languages), 1 / languages))
    order = np.argsort(-everything, axis=1, kind="stable")
    chosen = np.zeros((n, languages))
    chosen[np.arange(n), order[:, 0]] = 1
    reached = np.bincount(text, times * np.log(fit[np.arange(len(text)), order[text, 0]]))
    growing = np.arange(n)
    for size in range(2, languages + 1):
        rows = np.isin(text, growing)
        start = np.zeros((len(growing), languages))
        np.put_along_axis(start, order[growing, :size], 1 / size, axis=1)
        shares, likelihood = _estimate(np.searchsorted(growing, text[rows]), fit[rows], times[rows], start)
        better = likelihood - reached[growing] > penalty * np.log(words[growing] + 1)
        growing = growing[better]
        if not len(growing):
            break
        chosen[growing], reached[growing] = shares[better], likelihood[better]
    return chosen


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Letter models of all languages named in ``docs`` (``lang``, ``text``), from all its rows.

    The driver receives at most ``CELLS`` counts per language. Rows without a language teach nothing.
    """
    rows = count_letters(docs.where("lang is not null")).toPandas()
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((CELLS, len(languages)), np.float32)
    counts[rows["cell"], np.searchsorted(languages, rows["lang"])] = rows["n"]
    return LanguageModel(languages, counts)


def language_mixture(text: Column, model: LanguageModel, penalty: float = 2.0) -> Column:
    """Languages of a text: ``lang`` with the largest share, that ``share``, and all ``languages`` with theirs.

    Equal shares go to the language that sorts first. A null text, a text
    without a letter and any text under an empty model is ``und`` with share 0.
    """

    @F.arrow_udf("struct<lang:string,share:double,languages:map<string,double>>")
    def infer(texts: pa.Array) -> pa.Array:
        shares = np.concatenate([np.zeros((0, len(model.languages))), *(
            model.mixtures(some, penalty) for some in pieces(texts))])
        shares = np.column_stack([shares, 1 - shares.any(axis=1)])
        names = pa.array([*model.languages, UNDETERMINED], pa.string())
        best = shares.argmax(axis=1)
        top = np.where(best < len(model.languages), shares.max(axis=1), 0.0)
        row, column = np.nonzero(shares[:, :-1])
        mixture = pa.MapArray.from_arrays(
            pa.array(np.searchsorted(row, np.arange(len(shares) + 1)), pa.int32()), names.take(pa.array(column)),
            pa.array(shares[row, column]))
        return pa.StructArray.from_arrays([names.take(pa.array(best)), pa.array(top), mixture],
                                          ["lang", "share", "languages"])

    return infer(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: a fixed fifth of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def predict_languages(docs: DataFrame, **options) -> DataFrame:
    """Language of every row of ``docs`` (``doc_id``, ``text``, ``lang``), learned from those not held out.

    Returns ``doc_id``, ``held_out``, ``lang_pred`` and ``score``, the
    predicted language's share of the text. ``lang`` is used for learning
    only. Equal texts get equal results; an empty table gives an empty one.
    """
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    found = language_mixture(F.col("text"), model, **options)
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.share").alias("score"))


def predict_languages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return predict_languages(read_table(spark, base_dir, "documents"))
