"""Token ids in a fixed-width packed format.

Documents are tokenized in id order. Runs of them form blocks, in which every
token id takes the fewest bits that hold the vocabulary. Fixed widths turn a
token's position into its bit offset, so numpy unpacks any range of a block at
once. Blocks are rows of a Parquet table:

``part, block``         place of the block in the order of documents
``first``               token ids in the part before this block
``doc_ids, lengths``    the documents in the block and their numbers of ids
``width, packed``       bits per id, and the ids packed least significant bit first
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, compress, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopscore.llm.text import pieces, small_batches
from shopscore.session import checkpoint_root
from shopscore.sources.tables import read_table

BLOCKS = ("part int, block int, first long, doc_ids array<long>, lengths array<int>, width int, packed binary")
#: Latin letters whose lower case is one letter, then ASCII marks other than the apostrophe.
PLAIN_WORD = r"^(?P<stem>[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{12F}]+)(?P<tail>[!-&(-/:-@\[-`{-~]*)$"
#: Words kept per worker process, and bytes of text tokenized at once.
KNOWN_WORDS = 1 << 19
PIECE_BYTES = 1 << 21
#: What a tokenizer must do to text before its model for the ids of a text to be those of its words.
NORMALIZERS = ["NFC", "Replace", "Lowercase"]
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def pack(ids: np.ndarray, width: int) -> bytes:
    """Ids below ``2 ** width`` as consecutive fields of ``width`` bits."""
    if width in (8, 16, 32):
        return ids.astype(f"<u{width // 8}").tobytes()
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little", count=width)
    return np.packbits(bits, bitorder="little").tobytes()


def unpack(packed: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a block, read from their bytes alone."""
    if width in (8, 16, 32):
        return np.frombuffer(packed, f"<u{width // 8}", stop - start, start * width // 8).astype("<u4")
    first = start * width // 8
    own = np.frombuffer(packed, np.uint8, -(-stop * width // 8) - first, first)
    bits = np.unpackbits(own, bitorder="little")[start * width - first * 8:][:(stop - start) * width]
    out = np.zeros((stop - start, 32), np.uint8)
    out[:, :width] = bits.reshape(-1, width)
    return np.packbits(out, axis=1, bitorder="little").view("<u4").ravel()


class WordTokenizer:
    """Token ids of whole texts, each distinct word tokenized once.

    Made for byte-level BPE that drops white space and lower-cases: a text's
    ids are those of its words one after the other. Words come back often, so
    their ids are kept in one row; a full store forgets the words that did not
    come back. Marks behind a plain word are always tokens of their own, so
    the word is looked up without them.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.places: dict[str, int] = {}
        self.ids, self.ends = array("I"), array("q", [0])
        self.again = np.zeros(2 * KNOWN_WORDS, bool)

    def _forget(self) -> None:
        """Drop the words that occurred in one slice only."""
        ends, keep = np.array(self.ends), self.again[:len(self.places)]
        keep = np.pad(keep, (0, len(self.places) - len(keep)))
        sizes = np.diff(ends)
        self.ids = array("I", np.array(self.ids)[np.repeat(keep, sizes)].tobytes())
        self.ends = array("q", np.concatenate([[0], np.cumsum(sizes[keep])]).astype(np.int64).tobytes())
        self.places = {word: i for i, word in enumerate(compress(self.places, keep.tolist()))}
        self.again[:] = False

    def _known(self, place: int) -> array:
        return self.ids[self.ends[place]:self.ends[place + 1]]

    def _learn(self, word: str, ids: Iterable[int]) -> int:
        self.places[word] = place = len(self.places)
        self.ids.extend(ids)
        self.ends.append(len(self.ids))
        return place

    def _plain(self, stem: str) -> int:
        """Place of a word of plain letters in lower case, whose ids come straight from the tokenizer's model."""
        place = self.places.get(stem)
        if place is None:
            text = stem if stem.isascii() else self.bytes.pre_tokenize_str(stem)[0][0]
            place = self._learn(stem, [t.id for t in self.tokenizer.model.tokenize(text)])
        return place

    def _any(self, text: str) -> int:
        place = self.places.get(text)
        return self._learn(text, self.tokenizer.encode(text, add_special_tokens=False).ids) if place is None else place

    def _places(self, words: list[str]) -> np.ndarray:
        """Where the ids of every word are kept; new words are tokenized."""
        if len(self.places) > KNOWN_WORDS:
            self._forget()
        places = np.fromiter((self.places.get(w, -1) for w in words), np.int64, len(words))
        old = places[places >= 0]
        self.again[old[old < len(self.again)]] = True
        missing = np.flatnonzero(places < 0)
        new = [words[i] for i in missing.tolist()]
        parts = pc.extract_regex(pa.array(new, pa.string()), PLAIN_WORD)
        stems, tails = pc.utf8_lower(pc.struct_field(parts, "stem")), pc.struct_field(parts, "tail")
        for i, word, stem, tail in zip(missing.tolist(), new, stems.to_pylist(), tails.to_pylist(), strict=True):
            if stem is None:
                places[i] = self._any(word)
            elif tail or stem != word:
                ids = self._known(self._plain(stem))
                places[i] = self._learn(word, ids + self._known(self._any(tail)) if tail else ids)
            else:
                places[i] = self._plain(stem)
        return places

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids per text, and all ids in a row. A null text counts as empty."""
        words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
        coded = words.flatten().dictionary_encode()
        place = self._places(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        table, bounds = np.array(self.ids, np.uint32), np.array(self.ends)
        start, count = bounds[place], bounds[place + 1] - bounds[place]
        ends = np.concatenate([[0], np.cumsum(count)])
        flat = table[np.arange(ends[-1]) + np.repeat(start - ends[:-1], count)]
        per_text = ends[words.offsets.to_numpy() - words.offsets[0].as_py()]
        return np.diff(per_text), flat


class TextTokenizer:
    """Token ids of whole texts by any tokenizer, each text on its own."""

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids per text, and all ids in a row. A null text counts as empty."""
        ids = [self.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts.to_pylist()]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        return sizes, np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes.sum()))


def splits_into_words(definition: str) -> bool:
    """Whether a tokenizer treats the words of a text one by one, as :class:`WordTokenizer` does."""
    parts = json.loads(definition)
    normalizers = (parts["normalizer"] or {}).get("normalizers", [])
    splitters = (parts["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (parts["model"]["type"] == "BPE" and [n["type"] for n in normalizers] == NORMALIZERS
            and [p["type"] for p in splitters] == ["Split", "ByteLevel"]
            and splitters[0]["pattern"] == {"Regex": SPLIT} and not splitters[1]["add_prefix_space"])


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer | TextTokenizer:
    """One tokenizer per worker process, so that later tasks know the words of earlier ones."""
    return WordTokenizer(definition) if splits_into_words(definition) else TextTokenizer(definition)


def write_packed(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, block_ids: int = 1 << 16) -> None:
    """Tokenize ``docs`` (``doc_id``, ``text``) and write them as packed blocks in ascending id order.

    Every document is followed by ``end_id``; a null text counts as empty.
    Rows without an id come first; rows with equal ids are ordered by text. A
    block ends with the document that brings it to ``block_ids`` ids. An empty
    table writes an empty one. Tasks can be repeated: Spark publishes the
    blocks of a successful attempt only.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    entries = json.loads(definition)
    largest = max([end_id, *entries["model"]["vocab"].values(), *(t["id"] for t in entries["added_tokens"])])
    width = max(1, int(largest).bit_length())

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        part, block, first, held = TaskContext.get().partitionId(), 0, 0, 0
        ids, lengths, runs = [], [], []

        def close() -> pa.RecordBatch:
            all_ids = np.concatenate(runs)
            return pa.RecordBatch.from_pylist([{
                "part": part, "block": block, "first": first, "doc_ids": ids, "lengths": lengths, "width": width,
                "packed": pack(all_ids, width)}], schema=arrow_schema)

        for batch in batches:
            doc_ids = iter(batch.column("doc_id").to_pylist())
            for some in pieces(batch.column("text"), PIECE_BYTES):
                sizes, flat = tokenizer.encode(some)
                own_ids = islice(doc_ids, len(some))
                for doc_id, size, end in zip(own_ids, sizes.tolist(), np.cumsum(sizes).tolist(), strict=True):
                    ids.append(doc_id)
                    lengths.append(size + 1)
                    runs += [flat[end - size:end], np.array([end_id], np.uint32)]
                    held += size + 1
                    if held >= block_ids:
                        yield close()
                        block, first, held = block + 1, first + held, 0
                        ids, lengths, runs = [], [], []
        if ids:
            yield close()

    arrow_schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("first", pa.int64()),
                              ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())),
                              ("width", pa.int32()), ("packed", pa.binary())])
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    with small_batches(docs.sparkSession):
        ordered.mapInArrow(blocks, BLOCKS).write.parquet(folder)


def read_packed(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in a packed folder: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before. It comes from one total
    per part, the block's place in its part and the document's place in its
    block, so no task sees more than a part.
    """
    table = spark.read.schema(BLOCKS).parquet(folder)
    ids_in_block = F.aggregate("lengths", F.lit(0).cast("long"), lambda n, x: n + x)
    parts = table.groupBy("part").agg(F.max(F.col("first") + ids_in_block).alias("ids")).select(
        F.col("part").alias("_part"),
        (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                ids = unpack(row["packed"], row["width"], 0, int(ends[-1]))
                sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array([row["part"]] * len(ends), pa.int32()),
                     pa.array(starts + row["first"], pa.int64()), pa.array(row["lengths"], pa.int64()),
                     pa.array(sums, pa.int64())], ["doc_id", "part", "place", "n_tokens", "ids_crc32"])

    found = table.mapInArrow(documents, "doc_id long, part int, place long, n_tokens long, ids_crc32 long")
    return found.join(F.broadcast(parts), F.col("part") == F.col("_part")).select(
        "doc_id", (F.col("place") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def packed_ids(docs: DataFrame, tokenizer_file: str | None = None, end_id: int = 2,
               folder: str | None = None) -> DataFrame:
    """Write ``docs`` as packed ids and return what the files hold.

    The tokenizer defaults to ``word_bpe_49k.json`` in ``TOKENIZER_DIR``, and
    the folder to a new one in the session's checkpoint folder.
    """
    spark = docs.sparkSession
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = folder or f"{checkpoint_root(spark).rstrip('/')}/packed_ids/{uuid.uuid4().hex}"
    write_packed(docs, folder, tokenizer_file, end_id)
    return read_packed(spark, folder)


def packed_ids_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of all documents, written in the packed format and read back."""
    return packed_ids(read_table(spark, base_dir, "documents"))
