"""Parts of the corpus operators that work without Spark, against plain versions."""

import os

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from shopscore.llm import decontaminate, exact_topk, packed_ids, quality, simhash


@pytest.mark.parametrize("text", ["", " \n", "One", "a b c d e", "É à la carte, " * 40, "x " * 70000])
def test_simhash_equals_a_plain_count(text):
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0
    assert simhash.simhash(text.encode(), 4) % 2 ** 64 == want
    assert simhash.simhash(None, 4) == 0


@pytest.mark.parametrize("width", [1, 7, 8, 13, 16, 17, 32])
def test_packed_ids_are_read_back_from_any_place(width):
    ids = np.random.default_rng(width).integers(0, 2 ** width, 1001).astype(np.uint32)
    data = packed_ids.pack(ids, width)
    assert len(data) == -(-1001 * width // 8)
    for a, b in ((0, 1001), (3, 4), (500, 1001), (7, 7)):
        assert (packed_ids.unpack(data, width, a, b) == ids[a:b]).all()


def test_word_tokenizer_equals_the_whole_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        own = packed_ids.WordTokenizer(file.read())
    texts = [None, "", "  ", "It's 12.5% — don't!!", "ÉTÉ, naïve (co-op) İstanbul é, a b", "x\x1cy <|endoftext|> z.",
             "Straße ŒUVRE ñandú. " * 500, "words..., \t\n\x0b more\r\n"]
    sizes, flat = own.encode(pa.array(texts, pa.string()))
    full = [Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids for t in texts]
    assert sizes.tolist() == [len(f) for f in full] and flat.tolist() == [i for f in full for i in f]


def test_tiles_cover_reordered_passages():
    item = [f"w{i}" for i in range(20)]
    doc = ["x"] * 3 + item[10:] + ["y"] + item[:10]
    at = {tuple(item[i:i + 5]): i for i in range(16)}
    pairs = np.array([(i, at[tuple(doc[i:i + 5])]) for i in range(len(doc) - 4) if tuple(doc[i:i + 5]) in at])
    tiles = decontaminate.greedy_tiles(pairs[:, 0], pairs[:, 1], 5)
    assert sorted(tiles) == [(3, 10, 10), (14, 0, 10)]


def test_phrase_hashes_ignore_case_and_marks_across_segments(monkeypatch):
    monkeypatch.setattr(decontaminate, "SEGMENT_WORDS", 7)
    words = "the cat sat on the mat and the cat sat on a rug".split()
    n, hashes = decontaminate.phrase_hashes("The CAT, sat on: the mat; and the cat (sat) on a rug!".encode(), 3)
    phrases = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    assert n == len(words) and len(hashes) == len(phrases)
    assert all((hashes[i] == hashes[j]) == (phrases[i] == phrases[j]) for i in range(11) for j in range(11))


def test_scores_stay_exact_for_large_components():
    big = np.array([[2.0 ** 31, 1.0]])
    assert exact_topk.tile_scores(big, big).tolist() == [[2 ** 62 + 1]]


def test_attention_finds_bags_with_one_bad_passage():
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 6, 400)
    labels = rng.integers(0, 2, 400).astype(float)
    features = rng.normal(0, 1, (sizes.sum(), 4))
    ends = np.cumsum(sizes)
    features[ends[labels == 0] - 1, 0] += 6
    model = quality.fit_attention(features[:ends[299]], sizes[:300], labels[:300], epochs=150)
    predicted = model.score(features[ends[299]:], sizes[300:]) > 0.5
    assert (predicted == labels[300:]).mean() > 0.9


def test_passages_of_odd_texts():
    features, passages = quality.encode_passages(pa.array([None, "", "word", "a b " * 100]))
    assert passages.tolist() == [1, 1, 1, 4] and np.isfinite(features).all() and (features[:2] == 0).all()


def test_other_tokenizers_take_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    assert not packed_ids.splits_into_words(definition)
    texts = ["Two  words", None, "", " Über, it's\n"]
    sizes, ids = packed_ids.TextTokenizer(definition).encode(pa.array(texts))
    plain = [Tokenizer.from_str(definition).encode(t or "", add_special_tokens=False).ids for t in texts]
    assert sizes.tolist() == [len(p) for p in plain] and ids.tolist() == [i for p in plain for i in p]


def test_forgotten_words_are_tokenized_again(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    assert packed_ids.splits_into_words(definition)
    monkeypatch.setattr(packed_ids, "KNOWN_WORDS", 20)
    own, plain = packed_ids.WordTokenizer(definition), Tokenizer.from_str(definition)
    for i in range(40):
        text = f"Always, the same. word{i} Über{i}, {'x' * i} tail"
        sizes, ids = own.encode(pa.array([text]))
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids and sizes.tolist() == [len(ids)]
