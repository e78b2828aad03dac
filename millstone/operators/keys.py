"""Reference checks that do not shuffle the fact table on a hot key.

Checking that each sale's customer exists with a plain join sends all of a
hot customer's lines to one task.  Instead, the distinct referenced keys are
gathered first (combined map-side, so a hot key costs one row per task),
compared with the parent table, and only the usually tiny set of unknown keys
meets the fact table - a join Spark broadcasts once it has checked the set's
size, and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millstone.session import checkpoint_root

# Largest key set broadcast to every task (8 bytes a key: 16 MB of ids).
BROADCAST_KEY_LIMIT = 2_000_000


def materialize_counted(keys: DataFrame, limit: int | None = None) -> tuple[DataFrame, bool]:
    """Checkpoint ``keys`` reliably (to ``spark.checkpoint.dir``) and count
    it; returns the stored frame and whether it holds at most ``limit`` rows
    (default :data:`BROADCAST_KEY_LIMIT`), i.e. is small enough to broadcast."""
    checkpoint_root(keys.sparkSession)
    stored = keys.checkpoint(eager=True)
    return stored, stored.count() <= (BROADCAST_KEY_LIMIT if limit is None else limit)


def checked_broadcast(keys: DataFrame, limit: int | None = None) -> DataFrame:
    """``keys`` marked for broadcast when it holds at most ``limit`` rows.

    Its size is counted rather than estimated (:func:`materialize_counted`);
    above the limit it is returned unmarked and Spark shuffles instead.
    """
    stored, small = materialize_counted(keys, limit)
    return F.broadcast(stored) if small else stored


def collapse_rare_copies(rows: DataFrame, key: str = "id") -> DataFrame:
    """``rows`` with copies of a ``key`` taken once, where most keys occur once.

    Only keys are shuffled to find the repeated ones, and whole rows only where theirs is repeated.
    """
    repeated = checked_broadcast(rows.groupBy(F.col(key).alias("_key")).agg(F.count("*").alias("_n")).where("_n > 1").select("_key"))
    same = F.col(key).eqNullSafe(F.col("_key"))
    return rows.join(repeated, same, "left_anti").unionByName(rows.join(repeated, same, "left_semi").dropDuplicates([key]))


def unknown_keys(referencing: DataFrame, key: str, parent: DataFrame, parent_key: str = "id",
                 checked: bool = False) -> DataFrame:
    """Distinct non-null values of ``referencing[key]`` that name no parent row.

    With ``checked``, the set is materialised and broadcast when its size
    allows (:func:`checked_broadcast`).
    """
    used = referencing.select(key).where(F.col(key).isNotNull()).distinct()
    missing = used.join(parent.select(F.col(parent_key).alias(key)), key, "left_anti")
    return checked_broadcast(missing) if checked else missing


def with_existing_reference(fact: DataFrame, key: str, parent: DataFrame,
                            keys_from: DataFrame | None = None) -> DataFrame:
    """Rows whose ``key`` names a parent row.

    ``keys_from`` may supply the referenced keys more cheaply (for example the
    raw extract instead of its collapsed form: copies share their keys).
    """
    missing = unknown_keys(keys_from if keys_from is not None else fact, key, parent, checked=True)
    return fact.where(F.col(key).isNotNull()).join(missing, key, "left_anti")


def hot_keys(fact: DataFrame, key: str, share: float = 0.01) -> DataFrame:
    """Keys holding more than ``share`` of the rows of ``fact``.

    At most ``1 / share`` keys can qualify, so the result has a proven size
    bound.  Counting is a partially aggregated pass; the total is a lazy
    scalar subquery over the same counts.
    """
    counts = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    return counts.where(F.col("_n") > total * F.lit(share)).select(key)


def join_splitting_hot_keys(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner",
                            share: float = 0.01, keys_from: DataFrame | None = None) -> DataFrame:
    """``fact.join(dim, key, how)`` that keeps hot keys out of the shuffle.

    Rows whose key holds more than ``share`` of ``fact`` are joined against a
    broadcast of just those dimension rows (at most ``1 / share`` of them,
    since ``dim`` has one row per key); all other rows take the ordinary
    join, which is then balanced.  ``how`` is ``inner`` or ``left``.
    The shares may be counted on ``keys_from`` instead, such as the raw extract
    of a collapsed ``fact``: the result is the same and ``fact`` runs only once.
    """
    hot = F.broadcast(checked_broadcast(hot_keys(fact if keys_from is None else keys_from, key, share)))
    dim_hot = F.broadcast(dim.join(hot, key, "left_semi"))
    hot_rows = fact.join(hot, key, "left_semi").join(dim_hot, key, how)
    cold_rows = fact.join(hot, key, "left_anti").join(dim, key, how)
    return hot_rows.unionByName(cold_rows)


def unknown_references(referencing: DataFrame, parents: dict[str, DataFrame],
                       parent_key: str = "id") -> tuple[DataFrame, bool]:
    """(column, value) for every distinct non-null value of each referencing
    column that names no row of its parent table, from one pass.

    Each row is fanned out into (column, value) pairs, the pairs are made
    distinct once (combined map-side), and each column's values are compared
    with its parent.  The result is materialised and counted; the flag says
    whether it is small enough to broadcast.
    """
    pairs = referencing.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("bigint").alias("value")) for c in parents])).alias("p"))
    used = pairs.select("p.column", "p.value").where(F.col("value").isNotNull()).distinct()
    known = None
    for column, parent in parents.items():
        ids = parent.select(F.lit(column).alias("column"), F.col(parent_key).cast("bigint").alias("value"))
        known = ids if known is None else known.unionByName(ids)
    return materialize_counted(used.join(known, ["column", "value"], "left_anti"))


def with_reference_flags(fact: DataFrame, parents: dict[str, DataFrame], keys_from: DataFrame | None = None,
                         suffix: str = "_ok") -> DataFrame:
    """Add ``<column><suffix>`` per referencing column: true when the value
    names a parent row (null references are false).  The fact table only
    meets the small set of unknown values, never the parent tables."""
    unknown, small = unknown_references(keys_from if keys_from is not None else fact, parents)
    out = fact
    for column in parents:
        bad = unknown.where(F.col("column") == column).select(
            F.col("value").alias(column), F.lit(True).alias("_unknown"))
        out = (out.join(F.broadcast(bad) if small else bad, column, "left")
               .withColumn(column + suffix, F.col(column).isNotNull() & F.col("_unknown").isNull())
               .drop("_unknown"))
    return out
