"""Packing of tokenized documents into training sequences of fixed length.

Every task tokenizes its own documents and packs them as they come, so no text or token crosses
the network. Packing is bounded-space online best-fit: a fixed number of open sequences are kept
in a bitset keyed by their free space, a piece goes where it leaves the least room, and when too
many are open the fullest closes first.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT = 2
OPEN_SEQUENCES = 256

# How the byte-level vocabulary splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves, the rest from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=1)
def load_tokenizer(vocabulary: str) -> tiktoken.Encoding:
    """The byte-level BPE of a ``tokenizers`` JSON file; the string of an added token is one id."""
    with open(vocabulary, encoding="utf-8") as file:
        content = json.load(file)
    added = {token["content"]: token["id"] for token in content["added_tokens"]}
    of = _byte_of_symbol()
    ranks = {bytes(of[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in added}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)


def encoder(vocabulary: str):
    """A function from a text to its ids."""
    fast = load_tokenizer(vocabulary)

    def encode(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special="all")
        except ValueError:  # its split pattern can't take very long white space
            return _plain_tokenizer(vocabulary).encode(text, add_special_tokens=False).ids
    return encode


@lru_cache(maxsize=1)
def _plain_tokenizer(vocabulary: str) -> Tokenizer:
    """The same vocabulary in ``tokenizers``, which is slower but takes every text."""
    return Tokenizer.from_file(vocabulary)


class OpenSequences:
    """Best-fit placement into at most ``limit`` open sequences of ``length`` tokens."""

    def __init__(self, length: int, limit: int, first_id: int = 0):
        self.length, self.limit, self.next_id = length, limit, first_id
        self.by_space: dict[int, list[int]] = {}
        self.spaces = 0
        """Bit s is set while a sequence with s free tokens is open."""
        self.count = 0

    def place(self, size: int) -> tuple[int, int]:
        """The sequence and the offset in it for a piece of ``size`` tokens."""
        fitting = self.spaces >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.length, self.next_id
            self.next_id += 1
        if space > size:
            self._keep(sequence, space - size)
        return sequence, self.length - space

    def _take(self, space: int) -> int:
        held = self.by_space[space]
        sequence = held.pop()
        self.count -= 1
        if not held:
            self.spaces ^= 1 << space
        return sequence

    def _keep(self, sequence: int, space: int) -> None:
        if self.count == self.limit:
            fullest = (self.spaces & -self.spaces).bit_length() - 1
            if space <= fullest:
                return
            self._take(fullest)
        self.by_space.setdefault(space, []).append(sequence)
        self.spaces |= 1 << space
        self.count += 1


def _packer(vocabulary: str, length: int, end_id: int, open_sequences: int):
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary)
        held = OpenSequences(length, open_sequences, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                yield _pack(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), encode, held, length, end_id)
    return packed


def _pack(doc_ids: list, texts: list, encode, held: OpenSequences, length: int, end_id: int) -> pa.RecordBatch:
    pieces = []
    for doc_id, text in zip(doc_ids, texts):
        ids = np.array([*encode(text or ""), end_id], dtype="<u4").tobytes()
        total = len(ids) // 4
        start, size, piece = 0, total % length or length, 0
        while start < total:
            pieces.append([doc_id, piece, start, size, ids[4 * start:4 * (start + size)]])
            start, size, piece = start + size, length, piece + 1
    # longest first: short pieces then fill what the long ones leave
    pieces.sort(key=lambda p: -p[3])
    for piece in pieces:
        piece += held.place(piece[3])
    columns = list(zip(*pieces))
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
    names = ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def pack_documents(docs: DataFrame, vocabulary: str, length: int = SEQUENCE_LENGTH, end_id: int = END_OF_DOCUMENT,
                   open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and place every piece in a sequence of at most ``length`` tokens.

    ``vocabulary`` is the path of a byte-level BPE in the JSON format of ``tokenizers``; every
    executor must be able to read it. A document's ids are those of its text and ``end_id``. Only a
    document longer than a sequence is cut; all its pieces but the first have full length.

    Returns a row per piece: doc_id, piece (from 0), start (ids of the document before it), length,
    ids (little-endian unsigned 32-bit), sequence_id and offset, the place in the sequence. Null and
    empty texts are one piece that holds ``end_id`` alone. Repeated rows are packed each; other
    columns are ignored; an empty table gives an empty result.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _packer(vocabulary, length, end_id, open_sequences), PIECES)


def packing_report(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Place and checksum of every piece of ``docs``, without the ids themselves."""
    return pack_documents(docs, vocabulary).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                                                   "sequence_id", "offset")
