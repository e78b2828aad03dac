"""Removes every byte that a string of WIDTH bytes covers which also starts elsewhere.

Sorting the suffixes of a whole corpus in one place isn't possible, so the work is dealt
out by content first:

1. The starts in a text are cut into ranges.  Every WIDTH-byte string is ruled by the
   gram in it with the smallest hash, and a range holds the neighbouring starts with the
   same ruling gram.  Equal strings have equal rulers, so they meet under one key.
2. Ranges with the same bytes are merged into one with a number of copies.  With two or
   more copies all of their starts are repeated.
3. Different ranges under one key may still share strings, as at the ends of a copied
   passage.  Their suffixes are sorted in two stages: directly only those that are smaller
   than their successors, the rest by bucket scans over these.  Neighbours in that order
   with WIDTH bytes in common are repeated.
4. Keys with very many different ranges, as around a passage that many texts quote, are dealt
   out again in blocks of neighbouring starts.  A block whose common bytes stand nowhere else holds no
   repeats, and one whose bytes all stand elsewhere holds nothing else.  Only blocks in between, at the
   passage's ends, are cut into smaller ones.

Texts are shuffled only where they may hold such ranges or repeats; a bitmap of bounded
size tells which.  All others are finished where they are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millstone.llm.batches import read_table, written
from millstone.llm.near_duplicates import BASE, U64, mix, powers

WIDTH = 400
GRAM_BITS = 6  # a ruling gram has 2**6 bytes
GRAM = 1 << GRAM_BITS
SPREAD = WIDTH - GRAM + 1  # grams in a string
PLACE = U64(0xFFFFFFF)  # low bits that hold a gram's place, so that the leftmost wins
MANY = 500  # different ranges under one key that are sorted together
BLOCKS = (64, 8, 1)  # starts in a block, from turn to turn
SORTED_BYTES = 400_000  # of text whose suffixes are sorted at once
SLOT_BITS = 27  # of the bitmap that picks texts to shuffle: 16 MB
PAGE_BITS = 15  # of one row of it, as Spark's bitmap functions have them
JOB = "repeated_text"  # folder of its tables


def sums(data: np.ndarray) -> np.ndarray:
    """Running sums that give the hash of any part."""
    return np.concatenate([np.zeros(1, U64), np.cumsum((data.astype(U64) + U64(1)) * powers(len(data))[0][: len(data)], dtype=U64)])


def parts(total: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((total[ends] - total[starts]) * powers(len(total))[1][starts] + (ends - starts).astype(U64))


def ranges(text: str | None) -> tuple[np.ndarray, ...]:
    """Of each range the first start, how far the ruling gram lies behind it, the number of starts,
    and hashes of the ruling gram and of the bytes."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    if len(data) < WIDTH:
        return (np.empty(0, np.int32),) * 3 + (np.empty(0, np.int64),) * 2
    grams = data.astype(U64) + U64(1)
    for k in range(GRAM_BITS):
        grams = grams[: -(1 << k)] * (BASE ^ U64(k * 2 + 2)) + (grams[1 << k :] ^ (grams[1 << k :] >> U64(29)))
    grams = mix(grams)
    ruling, width = (grams & ~PLACE) | np.arange(len(grams), dtype=U64), 1
    while width * 2 <= SPREAD:
        ruling, width = np.minimum(ruling[:-width], ruling[width:]), width * 2
    ruling = np.minimum(ruling[: len(data) - WIDTH + 1], ruling[SPREAD - width :])
    first = np.flatnonzero(np.concatenate([[True], ruling[1:] != ruling[:-1]]))
    count = np.diff(np.append(first, len(ruling)))
    place = (ruling[first] & PLACE).astype(np.int64)
    content = parts(sums(data), first, first + count + WIDTH - 1) ^ mix((place - first).astype(U64))
    return first.astype(np.int32), (place - first).astype(np.int32), count.astype(np.int32), grams[place].view(np.int64), content.view(np.int64)


def text_ranges(text: Column) -> Column:
    @F.arrow_udf("array<struct<first: int, lead: int, count: int, ruler: bigint, content: bigint>>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = [ranges(text.as_py()) for text in batch]
            ends = np.cumsum([0, *(len(r[0]) for r in rows)]).astype(np.int32)
            columns = [np.concatenate(c) for c in zip(*rows, strict=True)] if rows else ranges(None)
            values = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["first", "lead", "count", "ruler", "content"])
            yield pa.ListArray.from_arrays(pa.array(ends), values)

    return found(text)


def suffix_order(data: bytes) -> np.ndarray:
    """All suffixes in the order of their first WIDTH bytes, by two-stage sorting."""
    text, n = np.frombuffer(data, np.uint8), len(data)
    # A suffix compares with its successor as its first byte does with the next other one.
    step = np.append(text[1:].astype(np.int16) - text[:-1], -1)
    other = np.minimum.accumulate(np.where(step != 0, np.arange(n), n)[::-1])[::-1]
    smaller = step[other] > 0
    direct = np.array(sorted(np.flatnonzero(smaller).tolist(), key=lambda i: data[i : i + WIDTH]), np.int64)
    bounds = np.searchsorted(text[direct], np.arange(257))
    larger: list[list[np.ndarray]] = [[] for _ in range(256)]
    larger[text[-1]].append(np.array([n - 1]))
    order = []
    for letter in range(256):
        scanned, wave = [], np.concatenate([np.empty(0, np.int64), *larger[letter]])
        while len(wave):  # suffixes before these that begin with the same byte follow at once
            scanned.append(wave)
            before = wave[wave > 0] - 1
            wave = before[(text[before] == letter) & ~smaller[before]]
        scanned.append(direct[bounds[letter] : bounds[letter + 1]])
        bucket = np.concatenate(scanned)
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[~smaller[before] & (text[before] > letter)]
        before = before[np.argsort(text[before], kind="stable")]
        letters, at = np.unique(text[before], return_index=True)
        for c, induced in zip(letters.tolist(), np.split(before, at[1:]), strict=False):
            larger[c].append(induced)
    return np.concatenate(order)


def repeated_starts(texts: list[bytes]) -> list[np.ndarray]:
    """For each text its starts, with WIDTH bytes left, whose string starts elsewhere too."""
    data = b"".join(texts)
    ends = np.cumsum([len(t) for t in texts])
    order = suffix_order(data)
    order = order[ends[np.searchsorted(ends, order, side="right")] - order >= WIDTH]
    padded = np.frombuffer(data + bytes(8), np.uint8)
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    pairs = np.arange(1, len(order))
    for depth in range(0, WIDTH, 8):  # common prefixes of neighbours
        left, right = order[pairs - 1] + depth, order[pairs] + depth
        pairs = pairs[(words[left] == words[right]).all(1)]
    found = np.unique(np.concatenate([order[pairs - 1], order[pairs]]))
    starts = ends - [len(t) for t in texts]
    return [part - start for part, start in zip(np.split(found, np.searchsorted(found, ends[:-1])), starts, strict=True)]


def sort_ranges(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated starts of ranges that come ordered by their ruler."""

    def solve(rows: list[dict]) -> pa.RecordBatch:
        out = []
        for row, starts in zip(rows, repeated_starts([r["bytes"] for r in rows]), strict=True):
            if row["copies"] == 1 and len(starts):
                cuts = np.flatnonzero(np.diff(starts) > 1) + 1
                for run in np.split(starts, cuts):
                    begin = row["first"] + int(run[0])
                    out.append((row["id"], row["print"], begin, begin + len(run) - 1 + WIDTH))
        columns = list(zip(*out, strict=True)) or [[]] * 4
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["id", "print", "start", "end"])

    held: list[dict] = []
    size = 0
    for table in tables:
        for row in table.to_pylist():
            if size >= SORTED_BYTES and row["ruler"] != held[-1]["ruler"]:
                yield solve(held)
                held, size = [], 0
            held.append(row)
            size += len(row["bytes"])
    if held:
        yield solve(held)


def blocks_of(data: bytes, lead: int, size: int) -> list[dict]:
    """Blocks of at most ``size`` starts of a range, cut at the same places around its ruling gram in every text.

    ``core`` is the hash of the bytes that all strings of the block have in common, those cut off by
    the range's ends included, and ``whole`` that of all bytes of the block.
    """
    total, count = sums(np.frombuffer(data, np.uint8)), len(data) - WIDTH + 1
    cuts = np.arange(-lead // size * size + lead, count, size)  # may begin before the range
    starts, ends = np.maximum(cuts, 0), np.minimum(cuts + size, count)
    place = mix((cuts - lead).astype(np.int64).view(U64))
    core = parts(total, cuts + size - 1, cuts + WIDTH) ^ place
    whole = parts(total, starts, ends + WIDTH - 1) ^ mix(place + (starts - cuts).astype(U64))
    return [
        {"at": at, "core": c, "whole": w, "bytes": data[at : end + WIDTH - 1]}
        for at, end, c, w in zip(starts.tolist(), ends.tolist(), core.view(np.int64).tolist(), whole.view(np.int64).tolist(), strict=True)
    ]


def text_blocks(size: int) -> Column:
    @F.arrow_udf("array<struct<at: int, core: bigint, whole: bigint, bytes: binary>>")
    def found(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct({"at": pa.int32(), "core": pa.int64(), "whole": pa.int64(), "bytes": pa.binary()}))
        for data, leads in batches:
            yield pa.array([blocks_of(d, lead, size) for d, lead in zip(data.to_pylist(), leads.to_pylist(), strict=True)], kind)

    return found("bytes", "lead")


def spans_by_blocks(ranges: DataFrame) -> DataFrame | None:
    """Spans of repeated strings in ranges, however many there are under one key.  None without ranges."""
    found = None
    for size in BLOCKS:
        if ranges.isEmpty():
            break
        blocks = ranges.withColumn("b", F.explode(text_blocks(size))).select(
            "ruler", "id", "print", "copies", (F.col("first") + F.col("b.at")).alias("first"), (F.col("lead") - F.col("b.at")).alias("lead"),
            "b.core", "b.whole", "b.bytes")
        blocks = written(blocks, JOB)

        def several(name: str, rows: DataFrame = blocks) -> DataFrame:
            return rows.groupBy("ruler", name).agg(F.count("*").alias("n")).where("n > 1").drop("n")

        repeated = blocks.where("copies = 1").join(several("whole"), ["ruler", "whole"], "left_semi").select(
            "id", "print", F.col("first").alias("start"), (F.col("first") + F.length("bytes")).alias("end"))
        found = repeated if found is None else found.unionByName(repeated)
        shared = blocks.join(several("core"), ["ruler", "core"], "left_semi")
        # One of several equal blocks stays, as others may share some of its strings.
        again = several("whole").withColumn("again", F.lit(2))
        ranges = shared.join(again, ["ruler", "whole"], "left").withColumn("copies", F.coalesce("again", "copies")).dropDuplicates(["ruler", "whole"])
    return found


def split_by(texts: DataFrame, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``texts`` whose ``print`` may be among the ``wanted`` ones, and those where it is not.

    Each print has a bit in a bitmap of fixed size, which is broadcast.  With very many wanted
    prints more rows share their bits, so more are shuffled, but none is missed.
    """
    slot = F.pmod("print", F.lit(1 << SLOT_BITS))
    bits = wanted.select(slot.alias("slot")).groupBy(F.shiftright("slot", PAGE_BITS).alias("page")).agg(
        F.bitmap_construct_agg(F.pmod("slot", F.lit(1 << PAGE_BITS))).alias("bits"))
    at = F.pmod(slot, F.lit(1 << PAGE_BITS)).cast("int")
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(at, 3) + 1, F.lit(1))), 16, 10).cast("int")
    marked = texts.join(F.broadcast(bits), F.shiftright(slot, PAGE_BITS) == F.col("page"), "left")
    found = F.coalesce(F.getbit(byte, at % 8) == 1, F.lit(False))
    return marked.where(found).select(*texts.columns), marked.where(~found).select(*texts.columns)


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Byte spans [start, end) of repeated strings, by ``id`` and ``print`` (hash of the text)."""
    named = docs.select(F.col(key).cast("bigint").alias("id"), F.xxhash64(text).alias("print"), F.col(text).alias("text"))
    pieces = written(named.select("id", "print", F.explode(text_ranges(F.col("text"))).alias("r")).select("id", "print", "r.*"), JOB)
    merged = written(
        pieces.groupBy("ruler", "content").agg(
            F.count("*").alias("copies"), *(F.first(c).alias(c) for c in ("id", "print", "first", "lead", "count"))
        ),
        JOB,
    )
    whole = pieces.join(merged.where("copies > 1").select("ruler", "content"), ["ruler", "content"]).select(
        "id", "print", F.col("first").alias("start"), (F.col("first") + F.col("count") + WIDTH - 1).alias("end")
    )
    several = merged.groupBy("ruler").agg(F.count("*").alias("kinds")).where("kinds > 1")
    unclear = written(merged.join(several, "ruler").withColumnsRenamed({"id": "own", "print": "own_print"}), JOB)
    data = F.substring(F.col("text").cast("binary"), F.col("first") + 1, F.col("count") + WIDTH - 1)
    holders, _ = split_by(named, unclear.select(F.col("own_print").alias("print")))
    # Rows that repeat an id and its text hold the same ranges.
    unclear = written(
        holders.join(unclear, F.col("id").eqNullSafe(F.col("own")) & (F.col("print") == F.col("own_print")))
        .select("ruler", "content", "kinds", "copies", "id", "print", "first", "lead", data.alias("bytes"))
        .dropDuplicates(["ruler", "content"]),
        JOB,
    )
    few = unclear.where(F.col("kinds") <= MANY).repartition("ruler").sortWithinPartitions("ruler")
    sorted_spans = few.mapInArrow(sort_ranges, "id bigint, print bigint, start int, end int")
    blocks = spans_by_blocks(unclear.where(F.col("kinds") > MANY))
    spans = whole.unionByName(sorted_spans)
    return spans if blocks is None else spans.unionByName(blocks)


def without(text: str | None, spans: list[dict] | None) -> tuple[bytes, int, int]:
    """The bytes outside the spans, how many were removed, and in how many runs."""
    data, kept, at, runs = (text or "").encode(), [], 0, 0
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if start > at or not runs:
            kept.append(data[at:start])
            runs += 1
        at = max(at, end)
    rest = b"".join([*kept, data[at:]])
    return rest, len(data) - len(rest), runs


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the remaining bytes) of every row.

    Null texts count as empty.  Rows that repeat a whole text of WIDTH bytes or more lose all of it.
    """
    spans = repeated_spans(docs, key, text).groupBy("id", "print").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    spans = written(spans.withColumnsRenamed({"id": "own", "print": "own_print"}), JOB)

    @F.arrow_udf("n_removed bigint, n_spans bigint, kept binary")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in batches:
            rows = [without(t.as_py(), s.as_py()) for t, s in zip(texts, spans, strict=True)]
            kept, removed, runs = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())], ["n_removed", "n_spans", "kept"]
            )

    named = docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("print"), F.col(text).alias("text"))
    touched, whole = split_by(named, spans.select(F.col("own_print").alias("print")))
    joined = touched.join(spans, F.col("id").eqNullSafe(F.col("own")) & (F.col("print") == F.col("own_print")), "left")
    none = F.lit(0).cast("bigint")
    rows = joined.select("id", "text", cut(F.col("text"), F.col("spans")).alias("r")).unionByName(
        whole.select("id", "text", F.struct(none.alias("n_removed"), none.alias("n_spans"), F.coalesce("text", F.lit("")).cast("binary").alias("kept")).alias("r")))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return rows.select(F.col("id").alias(key), size.alias("n_bytes"), "r.n_removed", "r.n_spans", "r.kept")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is repeated text, and a digest of what is left."""
    found = remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
