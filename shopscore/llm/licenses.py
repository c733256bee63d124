"""Licences of files, from notices in them or from the nearest directory above.

Passages of a file about as long as a known notice are compared with it by the
cosine of their TF-IDF vectors. A file without a notice of its own inherits the licence of the
closest directory that has a licence file, found by joining paths.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shopscore.session import cut_lineage

#: Notices by which each family of licences is recognised.
NOTICES = (
    ("Apache", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("GPL", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL", "This program is free software: you can redistribute it under the terms of the GNU General Public License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC", "Licensed under CC BY-NC 4.0"),
    ("CC", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
)
#: How a denial goes on that names the family: "not released under the MIT License".
FAMILY_WORDS = {"Apache": "apache", "MIT": "mit", "GPL": "gnu|gpl", "BSD": "bsd", "MPL": "mozilla|mpl", "CC": "cc|creative"}
#: Elements of Creative Commons licences, in the order of their names.
CC_ELEMENTS = {"noncommercial": "NC", "nc": "NC", "noderivatives": "ND", "noderivs": "ND", "nd": "ND", "sharealike": "SA", "sa": "SA"}
GNU_KINDS = {"affero ": "AGPL", "lesser ": "LGPL", "library ": "LGPL", None: "GPL"}
TERM = re.compile(r"[a-z0-9]+(?:[.][0-9]+)*")
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$"


#: Result of a file that reserves all rights and has no other notice.
RESERVED = "All-Rights-Reserved"
RESERVED_WORDS = ("all", "rights", "reserved")
#: Terms in at least one of so many files are weighed during the scan; rarer ones are joined afterwards.
COMMON_SHARE = 1000
COUNTED_AT_ONCE = 500_000
BEST = "struct<similarity:double,place:int,license:string>"
OPEN = "array<struct<place:int,license:string,dot:double,square:double,rare:array<struct<term:string,times:int>>>>"


def _weight(files_with: float, files: int) -> float:
    return math.log((1 + files) / (1 + files_with)) + 0.05


def reserves_rights(text: str | None) -> bool:
    """Whether a text says that all rights are reserved, across line ends too."""
    text = (text or "").lower()
    return RESERVED_WORDS[-1] in text and f" {' '.join(RESERVED_WORDS)} " in f" {' '.join(TERM.findall(text))} "


def exact_name(family: str, text: str) -> str | None:
    """The licence of a family that a text names, from the words that tell its members apart.

    The first mention decides, as licences name others further down. Without a
    version the family's name stands alone; a text that denies the licence has none.
    """
    words = " ".join(TERM.findall(text.lower()))
    if re.search(rf"\b(not|never) ([a-z]+ )?under (the |an? )?({FAMILY_WORDS[family]})\b", words):
        return None
    if family == "MIT":
        return "MIT"
    if family == "BSD":
        if "advertising materials" in words:
            return "BSD-4-Clause"
        two = "redistributions in binary form" in words and "neither the name" not in words
        return "BSD-2-Clause" if two else "BSD-3-Clause"
    if family == "CC":
        plain = words.replace("non commercial", "nc").replace("share alike", "sa").replace("no derivatives", "nd")
        found = re.search(rf"\b(?:attribution|by)((?: (?:{'|'.join(CC_ELEMENTS)}))*)(?: (\d\.\d))?\b", plain)
        elements = {CC_ELEMENTS[e] for e in found[1].split()} if found else set()
        return "-".join(["CC-BY", *sorted(elements), *([found[2]] if found and found[2] else [])])
    mention = re.search({"Apache": r"\bapache\b()", "MPL": r"\bmozilla public\b()",
                         "GPL": r"\bgnu (affero |lesser |library )?general public\b"}[family], words)
    name = GNU_KINDS[mention[1] if mention else None] if family == "GPL" else family
    version = re.search(r"\b(?:version|v|license) ?(\d(?:\.\d)?)\b", words[mention.start() if mention else 0:])
    return f"{name}-{version[1] if '.' in version[1] else version[1] + '.0'}" if version else name


class NoticeMatcher:
    """Closest notice for a text by TF-IDF cosine with its passages.

    A passage is a window as long as the notice, across line ends, or a shorter
    line. ``files_with`` says how many of ``files`` files hold a term, for all
    notice terms and all terms in at least one of ``COMMON_SHARE`` files. The
    weight of any other term lies between two bounds, and so does the cosine.
    """

    def __init__(self, files_with: dict[str, int], files: int, min_similarity: float) -> None:
        vectors = [Counter(TERM.findall(notice.lower())) for _, notice in NOTICES]
        self.weight = {t: _weight(files_with.get(t, 0), files) for t in {*files_with, *(t for v in vectors for t in v)}}
        self.rare_weights = _weight(files / COMMON_SHARE, files), _weight(0, files)
        self.min_similarity = min_similarity
        self.notices = []
        for vector in vectors:
            scaled = {t: n * self.weight[t] for t, n in vector.items()}
            norm = math.sqrt(sum(x * x for x in scaled.values()))
            self.notices.append((vector.total(), {t: x / norm for t, x in scaled.items()}))

    def _passages(self, lines: list[list[str]], words: list[str], size: int, notice: dict[str, float]) -> set[tuple]:
        """Passages with enough of a notice's terms to reach the least similarity."""
        size = min(size, len(words))
        held = np.cumsum([0.0] + [notice.get(t, 0.0) ** 2 for t in words])
        starts = np.flatnonzero(held[size:] - held[:-size] >= self.min_similarity ** 2 - 1e-9)
        return {tuple(words[at:at + size]) for at in starts} | {
            tuple(line) for line in lines
            if len(line) < size and sum(notice.get(t, 0.0) ** 2 for t in line) >= self.min_similarity ** 2 - 1e-9}

    def closest(self, text: str | None) -> tuple[dict | None, list[dict]]:
        """Closest notice among passages without rare terms, and the other passages that may be closer."""
        text = (text or "").lower()
        own = set(TERM.findall(text))
        near = [i for i, (_, notice) in enumerate(self.notices)
                if sum([x * x for t, x in notice.items() if t in own]) >= self.min_similarity ** 2 - 1e-9]
        if not near:
            return None, []
        lines = [TERM.findall(line) for line in text.split("\n")]
        words = [t for line in lines for t in line]
        least, found = self.min_similarity, []
        for i in near:
            size, notice = self.notices[i]
            for passage in self._passages(lines, words, size, notice):
                counts = Counter(passage)
                known = {t: n * self.weight[t] for t, n in counts.items() if t in self.weight}
                rare = [{"term": t, "times": n} for t, n in counts.items() if t not in self.weight]
                dot, square = sum(x * notice.get(t, 0.0) for t, x in known.items()), sum(x * x for x in known.values())
                most, sure = (dot / math.sqrt(square + sum((r["times"] * w) ** 2 for r in rare)) for w in self.rare_weights)
                least = max(least, sure)
                found.append((most, {"place": -i, "license": NOTICES[i][0], "dot": dot, "square": square, "rare": rare}))
        found = [f for f in found if f[0] >= least - 1e-9]
        settled = [{"similarity": round(most, 9), "place": f["place"], "license": f["license"]}
                   for most, f in found if not f["rare"]]
        return (max(settled, key=lambda f: (f["similarity"], f["place"]), default=None),
                [f for _, f in found if f["rare"]])


def _count_terms(files: DataFrame) -> DataFrame:
    """How many files hold each term (``term``, ``files_with``); the null term counts all files."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                held.update({None, *TERM.findall((text or "").lower())})
                if len(held) > COUNTED_AT_ONCE:
                    yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())],
                                                     ["term", "n"])
                    held.clear()
        yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())],
                                         ["term", "n"])

    return files.select("text").mapInArrow(count, "term string, n long").groupBy("term").agg(
        F.sum("n").alias("files_with"))


def _closest_notices(files: DataFrame, kept: list[Column | str], min_similarity: float) -> DataFrame:
    """``kept`` columns of ``files`` and ``_own``, the closest notice in the text or null.

    Reserved rights count where no notice is found: most notices that grant some stand below such a line.
    Passages with rare terms are few; their terms' counts are joined to them.
    """
    counts = cut_lineage(_count_terms(files))
    total = (counts.where("term is null").first() or {"files_with": 0})["files_with"]
    known = sorted({t for _, notice in NOTICES for t in TERM.findall(notice.lower())})
    common = F.col("term").isin(known) | (F.col("files_with") * COMMON_SHARE >= total)
    matcher = NoticeMatcher({r["term"]: r["files_with"] for r in counts.where("term is not null").where(common).collect()},
                            total, min_similarity)

    kind = StructType.fromDDL(f"best {BEST}, open {OPEN}, reserved boolean, names map<string,string>")
    arrow_kind = to_arrow_type(kind)

    @F.arrow_udf(kind)
    def match(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts.to_pylist():
            best, others = matcher.closest(text)
            families = {f["license"] for f in ([best] if best else []) + others}
            found.append((best, others, reserves_rights(text), [(f, exact_name(f, text)) for f in families]))
        return pa.array([dict(zip(kind.names, f, strict=True)) for f in found], arrow_kind)

    scanned = cut_lineage(files.select(*kept, F.monotonically_increasing_id().alias("_row"), match("text").alias("_found")))
    weight = F.log((1 + F.lit(total)) / (1 + F.col("files_with"))) + 0.05
    similarity = F.round(F.col("dot") / F.sqrt(F.col("square") + F.col("rare_square")), 9)
    joined = (scanned.select("_row", F.posexplode("_found.open").alias("_passage", "_open"))
              .select("_row", "_passage", "_open.*").withColumn("rare", F.explode("rare"))
              .select("*", "rare.term", "rare.times").join(counts, "term")
              .groupBy("_row", "_passage", "place", "license", "dot", "square")
              .agg(F.sum(F.pow(F.col("times") * weight, F.lit(2))).alias("rare_square"))
              .select("_row", F.struct(similarity.alias("similarity"), "place", "license").alias("_joined"))
              .where(F.col("_joined.similarity") >= min_similarity)
              .groupBy("_row").agg(F.max("_joined").alias("_joined")))
    reserved = F.when(F.col("_found.reserved"), F.struct(
        F.lit(1.0).alias("similarity"), F.lit(-len(NOTICES)).alias("place"), F.lit(RESERVED).alias("license")))
    best = F.greatest("_found.best", "_joined")
    name = F.element_at("_found.names", best["license"])
    named = F.when(name.isNotNull(), F.struct(best["similarity"].alias("similarity"), best["place"].alias("place"),
                                              name.alias("license")))
    return cut_lineage(scanned.join(joined, "_row", "left").withColumn("_own", F.coalesce(named, reserved)).drop(
        "_row", "_found", "_joined"))


def _directory(path: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(path, r"[^/]*$", ""), r"/$", "")


def scan_licenses(files: DataFrame, min_similarity: float = 0.6) -> DataFrame:
    """Licence of every row of ``files`` (``path``, ``text``; other columns are kept).

    Adds ``license``, ``similarity`` of the notice it comes from, and
    ``inherited_from``, the directory whose licence file decided, or null if
    the file has a notice itself. Files without any have a null ``license``.
    Where a directory has several licence files, the closest notice counts,
    then the first by name; reserved rights count last. Null paths inherit nothing.

    Inheritance is worked out once per directory, so a directory with many
    files does not weigh on the join of its ancestors.
    """
    kept = [c for c in files.columns if c not in ("text", "license", "similarity", "inherited_from")]
    own = _closest_notices(files, [*kept, _directory(F.col("path")).alias("_dir")], min_similarity)
    granted = own.where(F.col("path").rlike(LICENCE_FILE) & F.col("_own.license").isNotNull()).groupBy(
        F.col("_dir").alias("_from")).agg(F.min(F.struct(
            (F.col("_own.license") == RESERVED).alias("reserved"), (-F.col("_own.similarity")).alias("minus"), F.col("_own.license").alias("license"))).alias("grant"))
    parts = F.split("_dir", "/")
    above = own.select("_dir").where("_dir is not null").distinct().select("_dir", F.explode(F.concat(
        F.array(F.lit("")), F.transform(F.sequence(F.lit(1), F.size(parts)),
                                        lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/")))).alias("_from"))
    nearest = above.distinct().join(granted, "_from").groupBy("_dir").agg(F.max_by(
        F.struct("_from", "grant"), F.length("_from")).alias("_near"))
    has_own = F.col("_own.license").isNotNull()
    return own.join(nearest, "_dir", "left").select(
        *kept, F.coalesce("_own.license", "_near.grant.license").alias("license"),
        F.when(has_own, F.col("_own.similarity")).otherwise(-F.col("_near.grant.minus")).alias("similarity"),
        F.when(~has_own, F.col("_near._from")).alias("inherited_from"))
