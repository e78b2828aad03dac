"""Finds benchmark items in documents, also with small edits.

Random edits leave some stretches of an item as they were.  How long a stretch can be
counted on follows from the item's length, EDITS and RECALL, so each item has its own
seed length.  Seeds begin at every byte of items and documents alike, whatever the
script.  Where a seed agrees, the 64 bytes of the item around it are compared with the
document by edit distance, for many places at once.  What is near there is checked as a
whole by exact edit distance.  Short items are searched as they are, without edits.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millstone.llm.batches import read_table

EDITS = 0.2  # share of an item's bytes that may be edited
RECALL = 0.95  # chance at least to find an item with so many edits at random places
SHORTEST = 40  # bytes; shorter items are searched without edits
STARTS = (16, 8, 4, 2, 1)  # bytes of a short item that are looked up; the most that it has
LONGEST = 24  # bytes of a seed
PART = 64  # bytes of an item compared around a seed
PART_EDITS = 0.35  # share of them that may be edited, as edits can lie closer there
SLACK = 12  # bytes compared before and behind the place where the part should stand
PLACES = 1 << 16  # document bytes, and agreeing seeds, handled at once
ITEM_BYTES = 4_000_000  # of items in one matcher
U64 = np.uint64
BASE = U64(0x9E3779B97F4A7C15)
# A-Z become lower case and white space becomes a space before anything is compared.
FOLD = bytes(32 if c in b"\t\n\v\f\r" else c + 32 if 65 <= c <= 90 else c for c in range(256))
# Letters of scripts that put no spaces between words.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def edit_match(item: bytes, text: bytes, most: int) -> tuple[int, int] | None:
    """Least edit distance between ``item`` and a part of ``text``, and that part's end.

    Myers' bit-vector search; None if the distance is over ``most``.
    """
    masks: dict[int, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score, best = full, 0, len(item), None
    for end, c in enumerate(text, 1):
        same = masks.get(c, 0)
        across = (((same & up) + up) ^ up) | same | down
        more, less = down | ~(across | up) & full, up & across
        score += bool(more & top) - bool(less & top)
        more, less = more << 1 & full, less << 1 & full
        down, up = more & (same | down), less | ~(more | same | down) & full
        if score <= most and (best is None or score < best[0]):
            best = score, end
    return best


@cache
def seed_length(length: int) -> int:
    """The longest stretch, in steps of two, that an item of so many bytes keeps with a chance of RECALL."""
    for size in range(LONGEST, 1, -2):
        whole = (1 - EDITS) ** size
        none = [1.0] * size + [1 - whole]  # chance that so many bytes hold no such stretch
        for n in range(size + 1, length + 1):
            none.append(none[n - 1] - EDITS * whole * none[n - size - 1])
        if length >= size and none[length] <= 1 - RECALL:
            return size
    return 1


def within_word(before: bytes, after: bytes) -> bool:
    """True if a word goes on from the end of ``before`` to the start of ``after``."""
    pair = before[-4:].decode(errors="ignore")[-1:], after[:4].decode(errors="ignore")[:1]
    return all(c.isalnum() and not UNSPACED.match(c) for c in pair)


def seeds(data: np.ndarray, sizes: Iterable[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each size, in order, the hashes of so many bytes from each place in ``data`` on."""
    wide, found = data.astype(U64), np.zeros(len(data), U64)
    done = 0
    for size in sorted(sizes):
        for k in range(done, size):
            found = found[: max(0, len(data) - k)]
            found += wide[k:]
            found *= BASE
        done = size
        yield size, found


@dataclass
class Seeds:
    """Hashes of one length, in order, with the item and the offset that each stands for."""

    keys: np.ndarray
    items: np.ndarray
    offsets: np.ndarray
    shift: np.uint64 = field(init=False)
    known: np.ndarray = field(init=False)  # marks the leading bits of the hashes

    def __post_init__(self) -> None:
        bits = max(20, (4 * len(self.keys)).bit_length())
        self.shift, self.known = U64(64 - bits), np.zeros(1 << bits, bool)
        self.known[(self.keys >> self.shift).view(np.int64)] = True

    def hits(self, found: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(places, items, offsets) where ``found`` agrees with a key, about PLACES at a time."""
        at = np.flatnonzero(self.known.take((found >> self.shift).view(np.int64)))
        low = np.searchsorted(self.keys, found[at], side="left")
        counts = np.searchsorted(self.keys, found[at], side="right") - low
        at, low, counts = at[counts > 0], low[counts > 0], counts[counts > 0]
        group = np.cumsum(counts) // PLACES
        for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(group)) + 1):
            n = counts[part]
            own = np.arange(n.sum()) + np.repeat(low[part] - np.cumsum(n) + n, n)
            yield np.repeat(at[part], n), self.items[own], self.offsets[own]


@dataclass
class Matcher:
    """Benchmark items with their seeds."""

    items: list[tuple[int, bytes]]
    seeds: dict[int, Seeds] = field(init=False)
    data: np.ndarray = field(init=False)  # all items' bytes
    begins: np.ndarray = field(init=False)
    lengths: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.items = [(i, text if len(text) >= SHORTEST else text.strip()) for i, text in self.items]
        self.items = [(i, text) for i, text in self.items if text.strip()]
        self.lengths = np.array([len(text) for _, text in self.items], np.int64)
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(text for _, text in self.items) + bytes(PART), np.uint8)
        short = self.lengths < SHORTEST
        sizes = np.array([next(k for k in STARTS if k <= n) if n < SHORTEST else seed_length(n) for n in self.lengths.tolist()], np.int64)
        places = np.where(short, 1, self.lengths - sizes + 1)  # of seeds in each item
        self.seeds = {}
        for size, found in seeds(self.data, set(sizes.tolist())):
            own = np.flatnonzero(sizes == size)
            items = np.repeat(own, places[own])
            offsets = np.arange(len(items)) - np.repeat(np.cumsum(places[own]) - places[own], places[own])
            keys = found[self.begins[items] + offsets]
            order = np.argsort(keys, kind="stable")
            self.seeds[size] = Seeds(keys[order], items[order].astype(np.int32), offsets[order].astype(np.int32))

    def hits(self, data: np.ndarray, begin: int, end: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(places, items, offsets) of all agreeing seeds between two places, some PLACES at a time."""
        held, count = [], 0
        for start in range(begin, end, PLACES):
            for size, hashes in seeds(data[start : start + PLACES + max(self.seeds, default=0) - 1], self.seeds):
                for places, items, offsets in self.seeds[size].hits(hashes[:PLACES]):
                    held.append((places + start, items, offsets))
                    count += len(places)
                    if count >= PLACES:
                        yield tuple(map(np.concatenate, zip(*held, strict=True)))
                        held, count = [], 0
        if count:
            yield tuple(map(np.concatenate, zip(*held, strict=True)))

    def near(self, data: np.ndarray, places: np.ndarray, items: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Numbers of the hits around which part of the item is near the text, one for each part and place.

        Myers' bit-vector search, on all hits together.
        """
        lengths = self.lengths[items]
        begin = np.minimum(offsets // (PART // 2) * (PART // 2), np.maximum(0, lengths - PART))
        parts = self.begins[items] + begin
        starts = places - offsets + begin - SLACK
        _, first = np.unique(parts * len(data) + starts, return_index=True)
        kept, rows = np.unique(parts[first], return_inverse=True)
        size = np.zeros(len(kept), np.int64)
        size[rows] = np.minimum(PART, lengths[first])
        masks = np.zeros((len(kept), 256), U64)
        for k in range(PART):
            own = np.flatnonzero(size > k)
            masks[own, self.data[kept[own] + k]] |= U64(1 << k)
        masks, rows, at, size = masks.ravel(), rows * 256, starts[first], size[rows]
        last = (size - 1).astype(U64)
        up, down = np.full(len(at), ~U64(0)), np.zeros(len(at), U64)
        score, one = size.astype(U64), U64(1)
        best = score.copy()
        for k in range(PART + 2 * SLACK):
            same = masks.take(rows + data.take(at + k))
            across = same & up
            across += up
            across ^= up
            across |= same
            across |= down
            more, less = ~(across | up), across & up
            more |= down
            score += more >> last & one
            score -= less >> last & one
            np.minimum(best, score, out=best)
            more <<= one
            less <<= one
            down = more & across
            more |= across
            up = ~more
            up |= less
        return first[best <= PART_EDITS * size]

    def matches(self, texts: list[str | None]) -> list[list[tuple[int, int, int, int]]]:
        """For each text (item, start, end, edits) of its items; offsets count UTF-8 bytes.

        An item that occurs several times is reported for each place.
        """
        folded = [(text or "").encode().translate(FOLD) for text in texts]
        # Zeros around the texts leave room for comparisons at their ends.
        room = bytes(2 * PART)
        begins = len(room) + np.cumsum([0, *(len(text) + 1 for text in folded)])
        data = np.frombuffer(room + b"\0".join(folded) + room, np.uint8)
        hits: list[set[tuple[int, int]]] = [set() for _ in texts]
        found: list[list[tuple[int, int, int, int]]] = [[] for _ in texts]
        for places, items, offsets in self.hits(data, len(room), int(begins[-1])):
            short = self.lengths[items] < SHORTEST
            edited = np.flatnonzero(~short)
            edited = edited[self.near(data, places[edited], items[edited], offsets[edited])]
            for i in np.concatenate([np.flatnonzero(short), edited]).tolist():
                k = int(np.searchsorted(begins, places[i], side="right")) - 1
                n, start = int(items[i]), int(places[i] - offsets[i] - begins[k])
                if not short[i]:
                    hits[k].add((n, start))
                elif self.stands(folded[k], n, start):
                    found[k].append((self.items[n][0], start, start + len(self.items[n][1]), 0))
        return [own + self.checked(text, sorted(near)) for text, own, near in zip(folded, found, hits, strict=True)]

    def stands(self, folded: bytes, n: int, start: int) -> bool:
        """True if an item stands at ``start`` as it is, and not within longer words."""
        item = self.items[n][1]
        end = start + len(item)
        return folded.startswith(item, start) and not (
            within_word(folded[max(0, start - 4) : start], item) or within_word(item, folded[end : end + 4])
        )

    def checked(self, folded: bytes, hits: list[tuple[int, int]]) -> list[tuple[int, int, int, int]]:
        """What exact edit distances leave of (item number, start) hits."""
        found, seen = [], {}
        for n, start in hits:
            item_id, item = self.items[n]
            most = int(EDITS * len(item))
            if start < seen.get(n, -math.inf):  # the last check of this item saw this place
                continue
            begin, end = max(0, start - most), start + len(item) + 2 * most
            best = edit_match(item, folded[begin:end], most)
            seen[n] = start + 1
            if best:
                stop = begin + best[1]
                back = edit_match(item[::-1], folded[begin:stop][::-1], most)
                found.append((item_id, stop - back[1] if back else begin, stop, best[0]))
                seen[n] = stop - most
        return found


def contaminated(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item: str = "text") -> DataFrame:
    """``docs`` with ``leaks``, an array of (item, start, end, edits); empty if there are none.

    Items go to the executors in matchers of about ITEM_BYTES.  Items under SHORTEST bytes
    count where they stand unedited and as whole words.  Null and blank items are not
    searched; null and empty texts hold none.
    """
    known = items.select(F.col(item_id).cast("bigint").alias("id"), F.col(item).alias("item")).where(
        F.col("id").isNotNull() & F.col("item").isNotNull()
    )
    blocks = max(1, math.ceil((known.agg(F.sum(F.octet_length("item"))).first()[0] or 0) / ITEM_BYTES))
    leaks = []
    for block in range(blocks):
        rows = known.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).distinct().orderBy("id", "item").collect()
        leaks.append(search(F.col(text), Matcher([(row.id, row.item.encode().translate(FOLD)) for row in rows])))
    return docs.withColumn("leaks", F.concat(*leaks))


def search(text: Column, matcher: Matcher) -> Column:
    @F.arrow_udf("array<struct<item: bigint, start: int, end: int, edits: int>>")
    def leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = ("item", "start", "end", "edits")
        kind = pa.list_(pa.struct([("item", pa.int64()), *((n, pa.int32()) for n in names[1:])]))
        for batch in batches:
            found = matcher.matches(batch.to_pylist())
            yield pa.array([[dict(zip(names, m, strict=True)) for m in own] for own in found], kind)

    return leaks(text)


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document: where it stands and how many edits it has."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = contaminated(docs, read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select(
        "doc_id", F.col("leak.item").alias("item_id"), "leak.start", "leak.end", "leak.edits"
    )
