"""Whitening of embeddings from exact integer statistics.

Vectors are rounded down to steps of 1/256.  A task packs each dimension's bits,
shifted to start at zero, across its rows into 64-bit words: one word holds one bit of
64 rows.  The number of ones that two such words share, weighted by the places of both
bits, adds up to the exact sum of products of two dimensions.  Spark adds the sums
of all tasks, they are centred as integers, and only then become floating-point numbers
for the eigenvectors.  So no digits are lost, however many rows there are.

What Spark's driver receives grows with the square of the dimensions, not with the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millstone.llm.batches import read_table, written

STEPS = 256  # of one unit
BLOCK = 2**22  # entries whose bits a task packs at once
HALF = 60  # bits; larger sums travel in two parts
SUMS = "width int, i int, j int, high decimal(38,0), low decimal(38,0)"
WHITENED = "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


class Whitening(NamedTuple):
    """A fitted transformation; the columns of ``axes`` divide by the deviation already."""

    n: int
    sums: np.ndarray  # of each dimension, Python's integers
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float | None


def steps(vector: Column) -> Column:
    """A vector in whole steps, or null if it is empty, null or holds null or non-finite entries."""
    # Spark sorts NaN above infinity.
    sound = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    return F.when(sound & (F.size(vector) > 0), F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS)))


def bit_planes(x: np.ndarray) -> np.ndarray:
    """Words of every bit of every column of ``x`` (unsigned), as bits by columns by words."""
    columns = np.zeros((x.shape[1], -len(x) % 64 + len(x)), np.uint64)
    columns[:, : len(x)] = x.T
    return np.stack([
        np.packbits((columns >> np.uint64(bit) & np.uint64(1)).astype(np.uint8), axis=1).view(np.uint64)
        for bit in range(max(1, int(x.max()).bit_length()))
    ])


def scatter(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact sums and sums of products of the columns of ``x``, as Python's integers."""
    low = x.min(axis=0)
    planes = bit_planes(x.astype(np.uint64) - low.astype(np.uint64))
    bits, width, words = planes.shape
    flat = planes.reshape(bits * width, words)
    shared = np.zeros((bits * width, bits * width), np.int64)
    for p, plane in enumerate(flat):
        shared[p, p:] = np.bitwise_count(flat[p:] & plane).sum(axis=1, dtype=np.int64)
    shared = np.triu(shared, 1).T + shared
    exact = np.int64 if 2 * bits + len(x).bit_length() < 63 else object
    weights = np.array([1 << bit for bit in range(bits)], exact)
    sums = (weights @ np.diag(shared).reshape(bits, width).astype(exact)).astype(object)
    by_bit = shared.reshape(bits, width, bits, width).astype(exact)
    products = np.tensordot(weights, np.tensordot(weights, by_bit, (0, 0)), (0, 1)).astype(object)
    low = low.astype(object)
    products += np.outer(low, sums) + np.outer(sums, low) + len(x) * np.outer(low, low)
    return sums + len(x) * low, products


def task_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows, sums and sums of products of a task's vectors, apart for each vector width.

    Sums stand at ``j`` = -1, the number of rows at ``i`` = ``j`` = -1.
    """
    waiting: dict[int, list[np.ndarray]] = {}
    totals: dict[int, list] = {}

    def add(width: int) -> None:
        x = np.concatenate(waiting.pop(width))
        for i, part in enumerate((len(x), *scatter(x))):
            known = totals.setdefault(width, [0, 0, 0])
            known[i] = known[i] + part

    for batch in batches:
        for width, x in by_width(batch["x"]):
            waiting.setdefault(width, []).append(x[1])
            if sum(map(len, waiting[width])) * width >= BLOCK:
                add(width)
    for width in list(waiting):
        add(width)
    for width, (n, sums, products) in totals.items():
        i, j = np.triu_indices(width)
        values = [n, *sums, *products[i, j]]
        yield pa.record_batch({
            "width": pa.array([width] * len(values), pa.int32()),
            "i": pa.array([-1, *range(width), *i], pa.int32()),
            "j": pa.array([-1, *[-1] * width, *j], pa.int32()),
            "high": pa.array([v >> HALF for v in values], pa.decimal128(38, 0)),
            "low": pa.array([v & (1 << HALF) - 1 for v in values], pa.decimal128(38, 0)),
        })


def by_width(vectors: pa.ListArray) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
    """The vectors of each width as row numbers and a matrix."""
    ends = vectors.offsets.to_numpy()
    flat, widths = vectors.values.to_numpy(), np.diff(ends)
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        yield int(width), (rows, flat[ends[rows][:, None] + np.arange(width)])


def fit(vectors: DataFrame, components: int) -> Whitening | None:
    """Statistics of the distinct vectors in the column ``x``; None without any.

    Vectors of another width than most distinct ones (of several such widths, the largest) don't count.
    """
    sums = vectors.select("x").distinct().mapInArrow(task_sums, SUMS)
    sums = written(sums.groupBy("width", "i", "j").agg(F.sum("high").alias("high"), F.sum("low").alias("low")), "whitening")
    usual = sums.where("i = -1").orderBy(F.desc("low"), F.desc("width")).select("width").limit(1)
    found = {(r.i, r.j): (int(r.high) << HALF) + int(r.low) for r in sums.join(F.broadcast(usual), "width").collect()}
    if not found:
        return None
    n, width = found[-1, -1], max(i for i, _ in found) + 1
    totals = np.array([found[i, -1] for i in range(width)], object)
    products = np.array([[found[min(i, j), max(i, j)] for j in range(width)] for i in range(width)], object)
    covariance = ((n * products - np.outer(totals, totals)) / (n * n)).astype(float)
    values, vectors_ = np.linalg.eigh(covariance)
    values, vectors_ = values[::-1][:components], vectors_[:, ::-1][:, :components]
    spread = np.trace(covariance)
    # A direction in which the vectors don't differ can't be scaled to one.
    flat = values <= spread * width * np.finfo(float).eps
    axes = vectors_ / np.sqrt(np.where(flat, np.nan, values))
    kept = axes[:, ~flat]
    error = float(np.abs(kept.T @ covariance @ kept - np.eye(kept.shape[1])).max()) if kept.size else None
    return Whitening(n, totals, axes, np.where(flat, 0.0, values / (spread or 1.0)), error)


def project(x: np.ndarray, model: Whitening) -> tuple[list[int | None], np.ndarray]:
    """Each row's exact deviation (None beyond 64 bits) and its whitened coordinates."""
    n = model.n
    centre, rest = model.sums // n, model.sums % n
    largest = max(abs(int(x.min())), abs(int(x.max()))) + max(map(abs, centre)) + 1
    exact = np.int64 if 2 * largest.bit_length() + n.bit_length() + x.shape[1].bit_length() < 63 else object
    y = x.astype(exact) - centre.astype(exact)
    # With x = centre + y, a row's deviation is the sum of (n * y - rest)^2.
    squares, mixed, fixed = (y * y).sum(axis=1), y @ rest.astype(exact), int(rest @ rest)
    deviations = [n * n * int(s) - 2 * n * int(m) + fixed for s, m in zip(squares, mixed, strict=True)]
    return [d if d < 2**63 else None for d in deviations], (y - (rest / n).astype(float)).astype(float) @ model.axes


def whiten(table: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 4) -> DataFrame:
    """The first ``components`` whitened coordinates of every vector, one row each.

    Returns ``key``; ``component``, from 1 by falling variance; ``n``, the distinct vectors
    that the statistics rest on; ``deviation``, the exact sum of squares of n * x - sums, null
    where it needs more than 64 bits; ``whitened``; ``explained``, the component's share of the
    variance; ``identity_error``, how far the whitened covariance is from the identity at most.

    Left out are vectors that are null, empty, or hold null or non-finite entries, and those of
    another width than most.  Vectors of fewer dimensions have fewer components.  In a
    direction without variance ``whitened`` is null.  Repeated vectors count once in the
    statistics, but each row is returned.  Further columns are not read.
    """
    rows = table.select(F.col(key), steps(F.col(vector)).alias("x")).where("x is not null")
    schema = f"`{key}` {table.schema[key].dataType.simpleString()}, {WHITENED}"
    model = fit(rows, components)
    if model is None:
        return table.sparkSession.createDataFrame([], schema)

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width, count = model.axes.shape
        for batch in batches:
            for found, (rows, x) in by_width(batch["x"]):
                if found != width:
                    continue
                deviations, whitened = project(x, model)
                size = len(rows) * count
                yield pa.record_batch([
                    batch[0].take(pa.array(np.repeat(rows, count))),
                    pa.array(np.tile(np.arange(1, count + 1), len(rows)), pa.int32()),
                    pa.array(np.full(size, model.n), pa.int64()),
                    pa.array([d for d in deviations for _ in range(count)], pa.int64()),
                    pa.array(whitened.ravel(), from_pandas=True),
                    pa.array(np.tile(model.explained, len(rows))),
                    pa.array([model.identity_error] * size, pa.float64()),
                ], [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(coordinates, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened coordinates of every embedding."""
    return whiten(read_table(spark, data_dir, "embeddings"))
