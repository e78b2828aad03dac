"""Keyed bulk loads that skip keys already present."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def insert_ignore(existing: DataFrame, batch: DataFrame, key: list[Column], order: str = "id") -> DataFrame:
    """Rows of ``existing`` and ``batch`` with one row per key.

    Existing rows win over batch rows; among rows of one side the lowest
    ``order`` value wins.  Loading the result again changes nothing.  The
    choice is a ``min_by`` per key, so no window or global sort is needed.
    """
    columns = existing.columns
    tagged = (existing.select(*columns, F.lit(0).alias("_side"))
              .unionByName(batch.select(*columns, F.lit(1).alias("_side"))))
    keyed = tagged.select("*", *[k.alias(f"_k{i}") for i, k in enumerate(key)])
    rank = F.struct(F.col("_side"), F.col(order))
    winners = keyed.groupBy(*[f"_k{i}" for i in range(len(key))]).agg(
        F.min_by(F.struct(*columns), rank).alias("w"))
    return winners.select(*[F.col(f"w.{c}").alias(c) for c in columns])


def reseed_cities(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Load city rows keyed on province and name ignoring letter case
    (Unicode compared as stored), lowest id winning."""
    return insert_ignore(existing.select("id", "province_id", "name", "created_at"),
                         batch.select("id", "province_id", "name", "created_at"),
                         [F.col("province_id"), F.lower("name")])
