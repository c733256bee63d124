"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages. Every passage is encoded from its words; a
gated attention network, trained on document labels alone, weighs the passages,
and the weighted sum of their encodings gives the document's score. A few bad
passages can so decide about a long document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscore.llm.text import pieces
from shopscore.sources.tables import read_table

PASSAGE_WORDS = 64
#: Byte classes counted in every word; the rest of ASCII and the control bytes form one more.
CLASSES = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".", b",", b"!?", b"|",
           b"*#%&$@^~_=+<>/\\", b"'\"()-:;", bytes(range(128, 256)))
FEATURES = len(CLASSES) + 1 + 5


def _class_table() -> np.ndarray:
    table = np.full(256, len(CLASSES), np.int64)
    for i, members in enumerate(CLASSES):
        table[list(members)] = i
    return table


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and the number of passages per text.

    A passage is a run of ``PASSAGE_WORDS`` words; a text without words has
    one passage of zeros. Features are rates per word: bytes by class, word
    length, words without lower-case letters or without letters at all,
    words equal to the one before, and words that occurred in the passage before.
    """
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(texts, "")))
    offsets = words.offsets.to_numpy()
    coded = words.flatten().dictionary_encode()
    code = coded.indices.to_numpy().astype(np.int64)
    distinct = coded.dictionary.cast(pa.binary())
    size = pc.binary_length(distinct).to_numpy().astype(np.int64)
    owner = np.repeat(np.arange(len(size)), size)
    raw = np.frombuffer(pc.binary_join(pa.array([distinct.to_pylist()], pa.list_(pa.binary())), b"")[0].as_py(),
                        np.uint8)
    width = len(CLASSES) + 1
    counts = np.bincount(owner * width + _class_table()[raw], minlength=len(size) * width).reshape(-1, width)
    letters = counts[:, 0] + counts[:, 1] + counts[:, 9]
    per_word = np.column_stack([counts, size, (counts[:, 0] == 0) & (letters > 1), (letters == 0) & (size > 0)]).astype(float)

    lengths = np.diff(offsets)
    passages = np.maximum(1, -(-lengths // PASSAGE_WORDS))
    first = np.cumsum(passages) - passages
    place = np.arange(len(code)) - np.repeat(offsets[:-1] - offsets[0], lengths)
    passage = np.repeat(first, lengths) + place // PASSAGE_WORDS
    total = int(passages.sum())
    words_in = np.maximum(1, np.bincount(passage, minlength=total))
    columns = [np.bincount(passage, per_word[code, i], total) for i in range(per_word.shape[1])]
    same = np.zeros(len(code))
    same[1:] = (code[1:] == code[:-1]) & (place[1:] > 0)
    seen, times = np.unique(passage * max(1, len(size)) + code, return_counts=True)
    again = np.bincount(seen // max(1, len(size)), times - 1, total)
    return np.column_stack([*columns, np.bincount(passage, same, total), again]) / words_in[:, None], passages


@dataclass
class AttentionModel:
    """Weights of the passage encoder, the gated attention and the document score."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def score(self, features: np.ndarray, passages: np.ndarray) -> np.ndarray:
        """Probability of label 1 per document."""
        return _forward(self.weights, (features - self.mean) / self.scale, passages)["p"]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _forward(w: dict[str, np.ndarray], x: np.ndarray, passages: np.ndarray) -> dict[str, np.ndarray]:
    start = np.cumsum(passages) - passages
    x = np.clip(x, -8, 8)
    h = np.tanh(x @ w["encode"] + w["encode_bias"])
    t, g = np.tanh(h @ w["content"]), _sigmoid(h @ w["gate"])
    e = (t * g) @ w["attend"]
    e = np.exp(e - np.repeat(np.maximum.reduceat(e, start), passages))
    a = e / np.repeat(np.add.reduceat(e, start), passages)
    z = np.add.reduceat(a[:, None] * h, start, axis=0)
    return {"x": x, "h": h, "t": t, "g": g, "a": a, "z": z, "start": start,
            "p": _sigmoid(z @ w["score"] + w["score_bias"])}


def _gradients(w: dict[str, np.ndarray], f: dict[str, np.ndarray], passages: np.ndarray,
               labels: np.ndarray) -> dict[str, np.ndarray]:
    error = (f["p"] - labels) / len(labels)
    dz = np.repeat(error[:, None] * w["score"], passages, axis=0)
    da = (dz * f["h"]).sum(1)
    de = f["a"] * (da - np.repeat(np.add.reduceat(f["a"] * da, f["start"]), passages))
    dt = de[:, None] * w["attend"] * f["g"] * (1 - f["t"] ** 2)
    dg = de[:, None] * w["attend"] * f["t"] * f["g"] * (1 - f["g"])
    dh = (f["a"][:, None] * dz + dt @ w["content"].T + dg @ w["gate"].T) * (1 - f["h"] ** 2)
    return {"encode": f["x"].T @ dh, "encode_bias": dh.sum(0), "content": f["h"].T @ dt, "gate": f["h"].T @ dg,
            "attend": (f["t"] * f["g"]).T @ de, "score": f["z"].T @ error, "score_bias": error.sum(keepdims=True)}


def fit_attention(features: np.ndarray, passages: np.ndarray, labels: np.ndarray, hidden: int = 16,
                  epochs: int = 300, rate: float = 0.02, decay: float = 1e-3, seed: int = 3) -> AttentionModel:
    """Train on bags of passages with one label each, by Adam on the whole sample."""
    rng = np.random.default_rng(seed)
    w = {"encode": rng.normal(0, 0.3, (features.shape[1], hidden)), "encode_bias": np.zeros(hidden),
         "content": rng.normal(0, 0.3, (hidden, hidden)), "gate": rng.normal(0, 0.3, (hidden, hidden)),
         "attend": rng.normal(0, 0.3, hidden), "score": rng.normal(0, 0.3, hidden), "score_bias": np.zeros(1)}
    mean, scale = features.mean(0), features.std(0) + 0.01
    x = (features - mean) / scale
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, epochs + 1):
        slopes = _gradients(w, _forward(w, x, passages), passages, labels)
        for k, slope in slopes.items():
            slope = slope + decay * w[k] * (not k.endswith("bias"))
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.999 * second[k] + 0.001 * slope ** 2
            w[k] = w[k] - rate * first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    return AttentionModel(mean, scale, w)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: a fixed quarter of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train_quality(docs: DataFrame, labels: DataFrame, max_training_docs: int = 4000) -> AttentionModel | None:
    """Fit the model on at most ``max_training_docs`` labelled documents that are not held out.

    The sample is the labelled ids with the smallest hashes, so reruns train on
    the same documents. Only its passage features reach the driver. Returns
    ``None`` if no labelled document is found.
    """
    chosen = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_training_docs))

    @F.arrow_udf("struct<passages:int,features:array<double>>")
    def encode(texts: pa.Array) -> pa.Array:
        encoded = [encode_passages(some) for some in pieces(texts)]
        features = np.concatenate([np.zeros((0, FEATURES)), *(f for f, _ in encoded)])
        passages = np.concatenate([np.zeros(0, np.int64), *(p for _, p in encoded)])
        ends = np.concatenate([[0], np.cumsum(passages)]) * FEATURES
        return pa.StructArray.from_arrays(
            [pa.array(passages, pa.int32()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), features.ravel())],
            ["passages", "features"])

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "doc_id", "quality", encode("text").alias("bag")).orderBy("doc_id").select("quality", "bag.*").toPandas()
    if rows.empty:
        return None
    features = np.concatenate(rows["features"].to_list()).reshape(-1, FEATURES)
    return fit_attention(features, rows["passages"].to_numpy(np.int64), rows["quality"].to_numpy(float))


def quality_score(text: Column, model: AttentionModel | None) -> Column:
    """Score between 0 and 1 of a text column; 0.5 for every text if there was nothing to learn from."""
    if model is None:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [model.score(*encode_passages(some)) for some in pieces(texts)]
        return pa.array(np.concatenate([np.zeros(0), *scores]))

    return score(text)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, **options) -> DataFrame:
    """Quality of every row of ``docs`` (``doc_id``, ``text``), learned from ``labels`` (``doc_id``, ``quality``).

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from
    ``threshold`` on). Only the text counts: neither labels nor other columns
    enter a score. Null and empty texts get the score of an empty passage.
    Equal texts get equal scores. An empty table gives an empty result.
    """
    score = quality_score(F.col("text"), train_quality(docs, labels, **options))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", F.when(F.col("score") >= threshold, 1).otherwise(0))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, **options) -> DataFrame:
    """``docs`` without the documents that score below ``threshold``."""
    model = train_quality(docs, labels, **options)
    return docs if model is None else docs.where(quality_score(F.col("text"), model) >= threshold)


def score_quality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document."""
    return score_quality(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
