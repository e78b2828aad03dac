"""Near-duplicate documents: SuperMinHash signatures, banding, exact checks, union-find.

1. Texts with the same set of word shingles form one class; only its first document
   goes on, so any number of copies costs one comparison.
2. SuperMinHash gives each set a signature.  An element's ranks in the signature's
   slots are a random permutation, which lowers the variance, and it stops as soon
   as no slot can still fall.  Classes that agree in all rows of a band are
   candidates.
3. Candidates that hang together are compared on their full sets in blocks of
   bounded size.  A block reports a spanning forest of its links, not all pairs.
4. Union-find over those links gives the groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millstone.llm.batches import read_table
from millstone.operators.components import components, settled

BANDS, ROWS = 24, 6  # a pair at a similarity of 0.85 is missed once in 80,000
BLOCK = 400_000  # shingles compared in one block
U64 = np.uint64
BASE = U64(0x9E3779B97F4A7C15)
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
INVERSE = U64(pow(int(BASE), -1, 2**64))
POWERS = np.ones((2, 1), U64)  # of BASE and of its inverse modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all others."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def powers(n: int) -> np.ndarray:
    global POWERS
    if POWERS.shape[1] < n:
        POWERS = np.stack([np.cumprod(np.concatenate([np.ones(1, U64), np.full(2 * n, x)]), dtype=U64) for x in (BASE, INVERSE)])
    return POWERS


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word: what stands between ASCII white space, A-Z lower-cased."""
    data = np.frombuffer((text or "").encode().lower(), np.uint8)
    edges = np.diff(IS_SPACE[data].astype(np.int8), prepend=1, append=1)
    starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    if not len(starts):
        return np.empty(0, U64)
    up, down = powers(len(data))
    sums = np.concatenate([np.zeros(1, U64), np.cumsum((data.astype(U64) + U64(1)) * up[: len(data)], dtype=U64)])
    # Moved back to the text's start, equal words have equal sums wherever they stand.
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(U64))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of ``words`` consecutive words; a shorter text is one shingle."""
    hashes = word_hashes(text)
    width = min(words, len(hashes))
    if not width:
        return hashes
    n = len(hashes) - width + 1
    mixed = np.full(n, U64(width))
    for k in range(width):
        mixed = mix(mixed * BASE + hashes[k : k + n])
    return np.unique(mixed)


def signature(elements: np.ndarray, slots: int) -> np.ndarray:
    """SuperMinHash: for each slot the least of rank and fraction over all elements."""
    found = np.full(slots, np.iinfo(U64).max, U64)
    ranks = None
    for rank in range(slots):
        if found.max() < U64(rank) << U64(32):  # no later rank can lower any slot
            break
        drawn = mix(elements ^ U64((rank + 1) * 0x632BE59BD9B4E019 % 2**64))
        pick = rank + ((drawn >> U64(32)) % U64(slots - rank)).astype(np.intp)
        if ranks is None and rank == 0:
            slot, first = pick, pick
        else:
            if ranks is None:
                ranks = np.tile(np.arange(slots, dtype=np.int16), (len(elements), 1))
                rows = np.arange(len(elements))
                ranks[rows, first] = 0
            slot = ranks[rows, pick]
            ranks[rows, pick] = ranks[:, rank]
        np.minimum.at(found, slot, (U64(rank) << U64(32)) | (drawn & U64(0xFFFFFFFF)))
    return found


def sketch(text: Column, words: int) -> Column:
    """A struct of the set's ``size``, its ``digest`` and the hashes of its ``bands``.

    Texts without words have size 0 and neither digest nor bands.
    """

    @F.arrow_udf("size bigint, digest binary, bands array<bigint>")
    def sketched(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for text in batch:
                own = shingle_set(text.as_py(), words)
                if not len(own):
                    rows.append((0, None, None))
                    continue
                banded = signature(own, BANDS * ROWS).reshape(BANDS, ROWS)
                key = np.arange(BANDS, dtype=U64)
                for k in range(ROWS):
                    key = mix(key * BASE + banded[:, k])
                rows.append((len(own), hashlib.md5(own.tobytes(), usedforsecurity=False).digest(), key.view(np.int64)))
            sizes, digests, bands = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["size", "digest", "bands"],
            )

    return sketched(text)


def full_set(text: Column, words: int) -> Column:
    @F.arrow_udf("digest binary, shingles binary")
    def sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            raw = [shingle_set(text.as_py(), words).tobytes() for text in batch]
            digests = [hashlib.md5(x, usedforsecurity=False).digest() for x in raw]
            yield pa.StructArray.from_arrays([pa.array(digests, pa.binary()), pa.array(raw, pa.binary())], ["digest", "shingles"])

    return sets(text)


def forest(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join what any links between these sets join.

    Each set outside the largest group so far is compared with all others, until
    none is left.  Two members of the largest group need no comparison.
    """
    n, sizes = len(sets), np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(n), sizes)
    _, value = np.unique(np.concatenate(sets), return_inverse=True)
    owners = owner[np.argsort(value, kind="stable")]
    begins = np.concatenate([[0], np.cumsum(np.bincount(value))])
    own = np.split(value, np.cumsum(sizes)[:-1])
    group, done, links = np.arange(n), np.zeros(n, bool), []
    while True:
        largest = np.bincount(group, minlength=n).argmax()
        left = np.flatnonzero(~done & (group != largest))
        if not len(left):
            return links
        k = left[0]
        done[k] = True
        lengths = begins[own[k] + 1] - begins[own[k]]
        at = np.repeat(begins[own[k]] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        shared = np.bincount(owners[at], minlength=n)
        linked = np.flatnonzero(100 * shared >= percent * (sizes + sizes[k] - shared))
        for other in linked:
            if group[other] != group[k]:
                links.append((int(ids[k]), int(ids[other])))
                group[group == group[other]] = group[k]


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's ``key`` with ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their shingle sets share at least ``percent`` per cent
    of their union.  ``component_id`` is the smallest key that links lead to.  Texts
    without words are linked with nothing.  Rows with a null key are linked with
    nothing and kept; rows that repeat a key all stay and share its component.
    """
    sketches = settled(
        docs.select(F.col(key).cast("bigint").alias("id"), sketch(F.col(text), words).alias("own")).select("id", "own.*")
    )
    classes = sketches.where("id is not null and digest is not null").groupBy("digest").agg(F.min("id").alias("first"))
    heads = sketches.join(classes, "digest").where("id = first").select("id", "digest", "size", "bands")
    bands = heads.select("id", F.posexplode("bands").alias("band", "value"))
    shared = bands.groupBy("band", "value").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    suspects = components(bands.join(shared, ["band", "value"]).select(F.col("id").alias("a"), F.col("low").alias("b")))
    suspects = settled(suspects.join(heads.select("id", "digest", "size"), "id"))
    blocks = suspects.groupBy("component").agg(F.ceil(F.sum("size") / BLOCK).cast("int").alias("blocks"))

    # Every pair of blocks of a candidate group meets once.
    sets = (
        docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
        .join(suspects.select("id", "component", F.col("digest").alias("known")), "id")
        .select("id", "component", "known", full_set(F.col("text"), words).alias("own"))
        .where("own.digest = known")
        .join(blocks, "component")
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "id", "own.shingles")
    )

    def compare(table: pa.Table) -> pa.Table:
        members = dict(zip(table["id"].to_pylist(), table["shingles"], strict=True))
        ids = np.array(sorted(members))
        links = forest(ids, [np.frombuffer(members[i].as_buffer(), U64) for i in ids.tolist()], percent)
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    links = settled(sets.groupBy("component", "i", "j").applyInArrow(compare, "a bigint, b bigint"))
    groups = components(links).select(F.col("id").alias("first"), "component")
    joined = classes.join(groups, "first", "left").select("digest", F.coalesce("component", "first").alias("component"))
    # A key that stands on several texts joins their groups under its smallest component.
    return sketches.join(joined, "digest", "left").select(
        F.col("id").alias(key),
        F.col("size").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(True)).alias("kept"),
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 per cent of their three-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=3, percent=85)
