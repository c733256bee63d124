"""Spelling groups against a comparison of all pairs of words."""

import numpy as np
import pytest

from shopscore.llm import spelling


def _one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def _plain(counts, ratio):
    near = {w: [v for v in counts if _one_apart(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best is not None and counts[best] >= ratio * counts[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), counts[form[w]] if w in form else None)
            for w, n in counts.items()}


def test_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(7)
    words = {"".join(rng.choice(list("aabé"), rng.integers(6, 10))) for _ in range(300)}
    words |= {"aaaaaa", "aaaaaaa", "aaaaaaaa", "b" * 3000, "b" * 2999}
    counts = {w: int(5 ** rng.integers(1, 5)) for w in sorted(words)}
    rows = [(w, n) for w, n in counts.items()] + [(None, 9), ("short", 9), ("seldom", 4)]
    runs = spark.createDataFrame(rows, "word string, times int").selectExpr("word", "explode(sequence(1, times)) AS doc_id")
    assert {tuple(r) for r in spelling.group_spellings(runs).collect()} == _plain(counts, 5)


def test_words_are_whole_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "ÉCOLES, Letters9letters\nshort"), (2, None), (3, "")], "doc_id long, text string")
    assert sorted(r["word"] for r in spelling.text_words(docs).collect()) == ["letters", "letters", "Écoles"]
    assert spelling.group_spellings(spelling.text_words(docs.where("false"))).count() == 0
    with pytest.raises(ValueError):
        spelling.group_spellings(spelling.text_words(docs), ratio=1)


def test_equal_remainders_share_a_state():
    words = spelling.Acceptor(("tops", "taps", "top", "tap"))
    assert len(words.arcs) == 5
    assert spelling.compose(words) == {(a, b) for a in ("tops", "taps", "top", "tap") for b in (
        "tops", "taps", "top", "tap") if _one_apart(a, b)}
