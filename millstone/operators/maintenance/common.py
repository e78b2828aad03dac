"""Shared pieces of the batch maintenance operators."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millstone.functions.parsing import parse_id
from millstone.operators.keys import checked_broadcast

APPLIED, INVALID, NOT_FOUND, CONFLICT, BLOCKED = "applied", "invalid", "not_found", "conflict", "blocked"


@dataclass
class Change:
    """Result of applying a batch: new tables by name, outcomes and the rows
    created or changed (the shape depends on the operator)."""

    tables: dict[str, DataFrame]
    outcomes: DataFrame
    rows: DataFrame
    extra: dict[str, DataFrame] = field(default_factory=dict)


def ts(now: dt.datetime) -> Column:
    """A timestamp literal for ``now``."""
    return F.lit(now).cast("timestamp")


def high_water(table: DataFrame) -> Column:
    """Largest existing id (0 for an empty table) as a lazy scalar subquery."""
    return table.agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint")).scalar()


def new_ids(table: DataFrame | int, seq: Column | str = "seq") -> Column:
    """Id for a row created by request ``seq``: above every existing id,
    unique and rising with seq (gaps allowed).  ``table`` may also be the highest
    id ever given, so that ids of deleted rows stay unused."""
    highest = F.lit(table).cast("bigint") if isinstance(table, int) else high_water(table)
    return highest + (F.col(seq) if isinstance(seq, str) else seq)


def append_rows(table: DataFrame, rows: DataFrame, now: dt.datetime, defaults: dict | None = None,
                seq: str = "seq") -> DataFrame:
    """``table`` plus ``rows``, each new row given id ``max(id) + seq``, column
    defaults for nulls, and both timestamps set to ``now``."""
    filled = rows.withColumn("id", new_ids(table, seq))
    for column, value in (defaults or {}).items():
        filled = filled.withColumn(column, F.coalesce(F.col(column), F.lit(value)))
    filled = filled.withColumn("created_at", ts(now)).withColumn("updated_at", ts(now))
    return table.unionByName(filled.select(*table.columns))


def is_valid() -> Column:
    """True when the row's ``errors`` array is empty."""
    return F.size("errors") == 0


def exists_in(df: DataFrame, key: str, table: DataFrame, flag: str, table_key: str = "id") -> DataFrame:
    """Add boolean ``flag``: whether ``df[key]`` names a row of ``table``.

    The (large) table is probed with the batch's distinct keys - a semi
    join Spark broadcasts when the key set is small - and only the matches
    are deduplicated, so the table's own keys are never aggregated.
    """
    wanted = df.select(key).where(F.col(key).isNotNull()).distinct()
    found = (table.select(F.col(table_key).alias(key)).join(wanted, key, "left_semi")
             .distinct().withColumn(flag, F.lit(True)))
    return df.join(found, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def named_ids(batch: DataFrame, field: str, key: str = "id", materialize=None) -> DataFrame:
    """The ids that requests name in ``field``, as ``key``.

    With ``materialize`` they are counted and, if few enough, sent to every task, so that
    looking them up doesn't shuffle a large table.
    """
    ids = batch.select(parse_id(field).alias(key)).where(F.col(key).isNotNull()).distinct()
    return ids if materialize is None else checked_broadcast(ids)


def latest_per(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The row with the highest seq per ``key`` (``columns`` kept)."""
    packed = F.max_by(F.struct(*columns), F.col("seq")).alias("w")
    return df.groupBy(key).agg(packed).select(key, *[F.col(f"w.{c}").alias(c) for c in columns])


def outcome(status: Column, errors: Column, id_col: Column) -> list[Column]:
    """The outcome columns: seq, id, status and errors."""
    return [F.col("seq"), id_col.cast("bigint").alias("id"), status.alias("status"), errors.alias("errors")]


def replace_rows(table: DataFrame, changed: DataFrame, columns: list[str]) -> DataFrame:
    """``table`` with rows whose id appears in ``changed`` replaced by those rows."""
    kept = table.join(changed.select("id"), "id", "left_anti")
    return kept.select(*columns).unionByName(changed.select(*columns))


def keep(df: DataFrame, materialize=None) -> DataFrame:
    """Apply ``materialize`` (for example a reliable checkpoint) to a
    batch-sized frame that several outputs read, so its lineage - parsing,
    reference joins - runs once.  Identity when not given."""
    return df if materialize is None else materialize(df)


def empty_errors() -> Column:
    """An empty ``array<string>``."""
    return F.array().cast("array<string>")


def first_applied_delete(reqs: DataFrame, key: str) -> DataFrame:
    """``reqs`` with ``delete_seq``: the seq at which a valid, unblocked delete
    removed the row that ``key`` names (null if none did).

    ``reqs`` has ``action``, ``errors``, ``known`` and ``blocked``.
    """
    deletes = reqs.where((F.col("action") == "delete") & is_valid() & F.col("known") & ~F.col("blocked"))
    return reqs.join(deletes.groupBy(key).agg(F.min("seq").alias("delete_seq")), key, "left")


def named_status(not_there: Column) -> Column:
    """Outcome of requests in arrival order on rows that deletes may have removed.

    Requests on a row removed by a lower seq, or ``not_there``, are ``not_found``.
    """
    gone = F.coalesce(F.col("seq") > F.col("delete_seq"), F.lit(False))
    return (F.when(~is_valid(), F.lit(INVALID)).when(not_there | gone, F.lit(NOT_FOUND))
            .when((F.col("action") == "delete") & F.col("blocked"), F.lit(BLOCKED)).otherwise(F.lit(APPLIED)))


def with_error(missing: Column, name: str) -> Column:
    """The sorted ``errors`` plus ``name`` where ``missing`` holds."""
    return F.array_sort(F.array_compact(F.array_distinct(F.concat("errors", F.array(F.when(missing, F.lit(name)))))))


def merge(table: DataFrame, rows: DataFrame) -> DataFrame:
    """``table`` after a batch: ``rows`` replace those of the same id, and go where not ``present``."""
    kept = table.join(rows.select("id"), "id", "left_anti")
    return kept.select(*table.columns).unionByName(rows.where("present").select(*table.columns))
