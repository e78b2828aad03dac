"""Packing documents into training sequences of equal length and similar cost.

A transformer spends time in proportion to a document's tokens, and on attention to
their square.  Both are estimated for each document.  In windows of some million
tokens, documents in descending length then go to the sequence that costs least so
far and has room left.  Where the room ends the document is cut, and its rest is
assigned like a document of its own.

A window's sequences hold exactly its tokens: all have full length but the last few,
whose lengths are powers of two, which need no padding either.  A window lies within
one task, so no text is shuffled, and memory is bounded by a window and one document.
"""

from __future__ import annotations

import heapq
import json
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstone.llm.batches import read_table, tokenizer_file

LENGTH = 2048  # tokens of a sequence
END = 1  # id behind each document's last token
WINDOW = 2**21  # tokens packed together
# Tokens at which attention costs as much as all else: six times a model width of 1,024.
EVEN = 6144

# How byte-level vocabularies split a text before they merge bytes.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

PIECES = (
    "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
)


@lru_cache(maxsize=2)
def encoding(vocabulary: bytes) -> tiktoken.Encoding:
    """The encoder of a byte-level vocabulary file, whose ids rise in merge order."""
    # Such files write the bytes that don't print as the characters from U+0100 on.
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shifted = [b for b in range(256) if b not in printed]
    byte_of = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(shifted)}
    content = json.loads(vocabulary)
    return tiktoken.Encoding(
        "vocabulary",
        pat_str=PATTERN,
        mergeable_ranks={bytes(map(byte_of.__getitem__, piece)): i for piece, i in content["model"]["vocab"].items()},
        special_tokens={token["content"]: token["id"] for token in content["added_tokens"]},
    )


def token_ids(text: str | None, encoder: tiktoken.Encoding) -> np.ndarray:
    """A text's ids and the end id.  A special token's name in the text is that token."""
    text = text or ""
    special = any(name in text for name in encoder.special_tokens_set)
    ids = encoder.encode(text, allowed_special="all") if special else encoder.encode_ordinary(text)
    ids.append(END)
    return np.frombuffer(array("I", ids), "<u4")


def cost(tokens: int) -> float:
    """Estimated work for one stretch of ``tokens`` that attend to each other."""
    return tokens + tokens * tokens / EVEN


def capacities(tokens: int, length: int = LENGTH) -> list[int]:
    """Sequence lengths that hold exactly ``tokens``: full ones, then powers of two."""
    full, rest = divmod(tokens, length)
    return [length] * full + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def assign(lengths: list[int], length: int = LENGTH) -> Iterator[tuple[int, int, int, int, int]]:
    """(document, start, tokens, sequence, offset) of each piece of a window."""
    room = capacities(sum(lengths), length)
    filled = [0] * len(room)
    # A short sequence starts with the cost of what it lacks, so it is filled late.
    sequences = [(cost(length - size) if size < length else 0.0, i) for i, size in enumerate(room)]
    documents = [(-tokens, i, 0) for i, tokens in enumerate(lengths)]
    heapq.heapify(sequences)
    heapq.heapify(documents)
    while documents:
        left, document, start = heapq.heappop(documents)
        spent, sequence = heapq.heappop(sequences)
        tokens = min(-left, room[sequence] - filled[sequence])
        yield document, start, tokens, sequence, filled[sequence]
        filled[sequence] += tokens
        if filled[sequence] < room[sequence]:
            heapq.heappush(sequences, (spent + cost(tokens), sequence))
        if tokens < -left:
            heapq.heappush(documents, (left + tokens, document, start + tokens))


def pack(docs: DataFrame, vocabulary: bytes, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """The pieces of all documents, each with its place in a sequence.

    Returns ``key``, ``start`` (the document's tokens before the piece), ``length``,
    ``ids`` (little-endian unsigned 32-bit numbers), ``doc_tokens``, ``sequence_id`` and
    ``offset`` (the sequence's tokens before the piece).  Every token lies in exactly one
    piece.  A null or empty text has the end id alone.  Repeated rows and null keys are
    documents like others, no rows give no pieces, and further columns are not read.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(vocabulary)
        next_id = TaskContext.get().partitionId() << 33
        keys: list = []
        ids: list[np.ndarray] = []

        def window() -> pa.RecordBatch:
            nonlocal next_id
            sizes = list(map(len, ids))
            pieces = list(assign(sizes, length))
            document, start, tokens, sequence, offset = zip(*pieces, strict=True)
            columns = [
                pa.array([keys[d] for d in document], key_type),
                pa.array(start, pa.int64()),
                pa.array(tokens, pa.int64()),
                pa.array([ids[d][s : s + n].tobytes() for d, s, n in zip(document, start, tokens, strict=True)], pa.binary()),
                pa.array([sizes[d] for d in document], pa.int64()),
                pa.array([next_id + s for s in sequence], pa.int64()),
                pa.array(offset, pa.int64()),
            ]
            next_id += max(sequence) + 1
            return pa.record_batch(columns, names)

        names = [key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        waiting = 0
        for batch in batches:
            key_type = batch.schema.field(0).type
            for name, content in zip(batch[0].to_pylist(), batch[1], strict=True):
                keys.append(name)
                ids.append(token_ids(content.as_py(), encoder))
                waiting += len(ids[-1])
                if waiting >= WINDOW:
                    yield window()
                    keys, ids, waiting = [], [], 0
        if keys:
            yield window()

    return docs.select(key, text).mapInArrow(packed, f"`{key}` {docs.schema[key].dataType.simpleString()}, {PIECES}")


def read_vocabulary(path: str | None = None) -> bytes:
    """A vocabulary file's bytes; by default the 50,000-merge one of TOKENIZER_DIR."""
    with open(path or tokenizer_file("byte_bpe_50k.json"), "rb") as f:
        return f.read()


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    pieces = pack(read_table(spark, data_dir, "documents"), read_vocabulary())
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
