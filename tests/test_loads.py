"""Loads into tables that keep earlier loads, and documents that arrive as JSON text."""

import json
import os
from shopscore.sources.json_documents import parse_documents, read_text_documents
from shopscore.sources.tables import SCHEMAS


def test_documents_are_read_from_files(spark, scratch):
    for name, text in (("a.json", '{\n"match_id": 7}'), ("b.json", '{"match_id"')):
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as file:
            file.write(text)
    found = parse_documents(read_text_documents(spark, scratch), SCHEMAS["scorecards"], {"match_id": "no_match"})
    assert {r["path"][-6:]: (r["problem"], r["document"] and r["document"]["match_id"]) for r in found.collect()} == {
        "a.json": (None, 7), "b.json": ("not_json", None)}
