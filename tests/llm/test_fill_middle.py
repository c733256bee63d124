"""Fill-in-the-middle examples against plain slicing of the text."""

import hashlib
import re

import numpy as np
import pytest

from shopscore.llm import fill_middle as fim


def _plain(doc_id, text, unit):
    text = text or ""
    starts = list(range(len(text))) if unit == "code_point" else [
        0 if i == 0 else m.start() for i, m in enumerate(re.finditer(r"[^\x20\x09-\x0D]+", text))]
    n = len(starts)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    one, two, keep, order = (int(digest[k:k + 8], 16) for k in (0, 8, 16, 24))
    if not text or keep % 100 >= 90 or any(m in text for m in ("<P>", "<S>", "<M>")):
        return n, "plain", None, None, text
    a, b = ([*starts, len(text)][k] for k in sorted((one % (n + 1), two % (n + 1))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit", ["code_point", "word"])
def test_examples_equal_plain_slicing_and_restore(spark, unit):
    rng = np.random.default_rng(1)
    letters = np.array(list("abc<> \n\té日🎉"))
    texts = [None, "", "a <S> b", " \n lead", "word " * 5000, "🎉" * 3000, "tail  "]
    texts += ["".join(rng.choice(letters, rng.integers(1, 3000))) for _ in range(150)]
    texts = [t if t is None or unit == "code_point" or t.split() else "x" for t in texts]
    rows = [(i // 2, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, output string")
    made = fim.fill_middle(docs, unit=unit)
    got = made.select("*", fim.restore_text(made["output"], made["form"]).alias("restored")).collect()
    want = sorted(((i, *_plain(i, t, unit), t or "") for i, t in rows), key=repr)
    assert sorted((tuple(r) for r in got), key=repr) == want
    assert fim.fill_middle(docs.where("false"), unit=unit).count() == 0


def test_every_cut_is_found_in_its_block():
    data = ("é" * 700 + "x" * 900 + "🎉" * 300).encode()
    index = fim.TextIndex(data)
    text = data.decode()
    assert index.units == len(text)
    for k in range(len(text) + 1):
        assert index.cut(k) == (len(text[:k].encode()), k)
