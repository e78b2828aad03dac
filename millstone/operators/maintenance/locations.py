"""Places that were loaded twice, and customers' locations that don't fit together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millstone.sources.tables import Tables

LOCATION = ["province_id", "city_id", "town_id"]


def with_master(places: DataFrame, parent: str) -> DataFrame:
    """``places`` with ``master_id``, the lowest id among those of the same parent and name, ignoring case."""
    return places.withColumn("master_id", F.min("id").over(Window.partitionBy(parent, F.lower("name"))))


def merged_places(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Cities and towns with their ``master_id``; towns name the master of their city."""
    cities = with_master(t.cities, "province_id")
    masters = cities.select(F.col("id").alias("city_id"), F.col("master_id").alias("city_master"))
    towns = t.towns.join(masters, "city_id", "left").withColumn("city_id", F.coalesce("city_master", "city_id"))
    return cities, with_master(towns.select(*t.towns.columns), "city_id")


def settled_customers(t: Tables, cities: DataFrame, towns: DataFrame) -> DataFrame:
    """Customers with their location settled from the town upwards, and ``changed``.

    A known town decides the city and a known city the province.  What names no known
    place becomes null.
    """
    known_city = cities.select(F.col("id").alias("city_id"), F.col("master_id").alias("own_city"))
    known_town = towns.select(F.col("id").alias("town_id"), F.col("master_id").alias("new_town"), F.col("city_id").alias("up"))
    # Towns name masters, which are cities themselves.
    known_town = known_town.join(cities.select(F.col("id").alias("up"), F.lit(True).alias("up_known")), "up", "left").select(
        "town_id", "new_town", F.when(F.col("up_known"), F.col("up")).alias("town_city"))
    provinces = t.provinces.select(F.col("id").alias("province_id"), F.col("id").alias("own_province"))
    above = cities.select(F.col("id").alias("new_city"), F.col("province_id").alias("up")).join(
        t.provinces.select(F.col("id").alias("up")), "up").withColumnRenamed("up", "city_province")
    found = (t.customers.join(known_town, "town_id", "left").join(known_city, "city_id", "left")
             .join(provinces, "province_id", "left").withColumn("new_city", F.coalesce("town_city", "own_city"))
             .join(above, "new_city", "left").withColumn("new_province", F.coalesce("city_province", "own_province")))
    new = dict(zip(LOCATION, ("new_province", "new_city", "new_town"), strict=True))
    same = F.lit(True)
    for column, settled in new.items():
        same = same & F.col(column).eqNullSafe(F.col(settled))
    return found.select(*[F.col(new.get(c, c)).alias(c) for c in t.customers.columns], (~same).alias("changed"))
