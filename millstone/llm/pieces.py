"""SentencePiece encoding and decoding through a table of distinct chunks.

A SentencePiece model writes a space as the marker ``▁``.  When no piece holds a
marker after another character, no merge can cross from one marked word into the
next, so each distinct word needs segmenting only once.  A task keeps the ids of
the chunks it has met in a table of bounded size and joins them by position; the
library itself segments the chunks that are new.  Models whose pieces do cross
markers, or whose normalizer changes chunks together, are encoded text by text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millstone.llm.batches import read_table, tokenizer_file

MARKER = "▁"
CHUNKS = re.compile(f"[ {MARKER}]+[^ {MARKER}]*")
TABLE_SIZE = 400_000  # chunks remembered by one Python worker, some 70 MB
LONGEST_KEPT = 64  # characters; longer chunks hardly ever return
PROBES = ("a  b c ", " one\ntwo  ① ﬁ ", "▁x 　y\r\n")


class Codec:
    """Encodes and decodes like the library, without begin or end ids."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        names = [self.library.id_to_piece(i) for i in range(size)]
        self.marker_id = self.library.piece_to_id(MARKER)
        self.pieces = [
            None
            if self.library.is_control(i) or self.library.is_unknown(i)
            else bytes([int(name[1:-1], 16)])
            if self.library.is_byte(i)
            else name.replace(MARKER, " ").encode()
            for i, name in enumerate(names)
        ]
        self.marked = np.array([name.startswith(MARKER) for name in names])
        self.table: dict[str, bytes] = {}
        self.chunked = not any(MARKER in name.lstrip(MARKER) for name in names) and all(
            np.frombuffer(self._joined(text), np.int32).tolist() == self.library.encode(text) for text in PROBES
        )

    def _segment(self, chunks: list[str]) -> dict[str, bytes]:
        """Ids of chunks, which are named without their first marker."""
        # Words go through the library as one text; its ids fall apart again
        # where a piece begins with a marker.
        words = [c for c in chunks if c and c[0] not in (" ", MARKER)]
        ids = np.asarray(self.library.encode(" ".join(words)), np.int32)
        starts = [*np.flatnonzero(self.marked[ids]).tolist(), len(ids)]
        raw = ids.tobytes()
        found = {c: raw[4 * i : 4 * j] for c, i, j in zip(words, starts[:-1], starts[1:], strict=True)}
        for c in chunks:
            if c not in found:
                found[c] = np.asarray(self.library.encode(c) if c else [self.marker_id], np.int32).tobytes()
        return found

    def _joined(self, text: str) -> bytes:
        if "  " in text or MARKER in text or text[0] == " " or text[-1] == " ":
            chunks = [c[1:] for c in CHUNKS.findall(" " + text)]
        else:
            chunks = text.split(" ")
        ids = list(map(self.table.get, chunks))
        if None in ids:
            new = self._segment(list({c for c, known in zip(chunks, ids, strict=True) if known is None}))
            ids = [known or new[c] for c, known in zip(chunks, ids, strict=True)]
            if len(self.table) + len(new) > TABLE_SIZE:
                self.table = {}
            self.table.update(item for item in new.items() if len(item[0]) <= LONGEST_KEPT)
        return b"".join(ids)

    def encode(self, text: str | None) -> np.ndarray:
        if not text:
            return np.empty(0, np.int32)
        if not self.chunked:
            return np.asarray(self.library.encode(text), np.int32)
        return np.frombuffer(self._joined(text), np.int32)

    def decode(self, ids: list[int]) -> str:
        try:
            text = b"".join([self.pieces[i] for i in ids]).decode()
        except (TypeError, UnicodeDecodeError):  # special ids, or bytes that are no text
            return self.library.decode(ids)
        return text[1:] if ids and self.marked[ids[0]] else text


@lru_cache(maxsize=2)
def codec(model: bytes) -> Codec:
    """One codec for each Python worker, so that its table outlives a batch."""
    return Codec(model)


def encode(text: Column, model: bytes) -> Column:
    """The ids of a text column as an array; a null or empty text has none."""

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = codec(model)
        for batch in batches:
            found = [own.encode(x.as_py()) for x in batch]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *found])))

    return ids(text)


def decode(ids: Column, model: bytes) -> Column:
    """The text of an array of ids; null or no ids give an empty text."""

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = codec(model)
        for batch in batches:
            yield pa.array([own.decode(x.as_py() or []) for x in batch], pa.string())

    return text(ids)


def read_model(path: str | None = None) -> bytes:
    """A model file's bytes; by default the 32,000-piece model of TOKENIZER_DIR."""
    with open(path or tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        return f.read()


def tokenize(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """``docs`` with ``ids`` (their pieces) and ``decoded`` (the text of the ids).

    Columns of these names are replaced.  Every row stays, repeated ones too.
    """
    return docs.withColumn("ids", encode(F.col(text), model)).withColumn("decoded", decode(F.col("ids"), model))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece count and digests of the ids and of the decoded text, for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return tokenize(docs, read_model()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )
