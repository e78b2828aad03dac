"""Exact nearest neighbours of 64-bit codes by incremental multi-index hashing.

Each code is cut into four segments of 16 bits.  Codes within a distance of
4r + 3 agree with the query in some segment up to r bits.  So the search looks up all
segment values at distance 0, then 1, and so on.  A query is done when its k-th
verified distance is no larger than what the radii so far are proven to cover.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millstone.llm.batches import read_table
from millstone.operators.components import settled

SEGMENTS, BITS = 4, 16
NEIGHBOURS = 10


def sign_code(vector: Column) -> Column:
    """One bit for each positive element of a 64-element vector.

    Null for vectors of another length or with null or NaN elements.
    """
    whole = (F.size(vector) == SEGMENTS * BITS) & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x))
    bits = F.transform(vector, lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("bigint"), i)).otherwise(F.lit(0).cast("bigint")))
    return F.when(whole, F.aggregate(bits, F.lit(0).cast("bigint"), lambda a, b: a.bitwiseOR(b)))


def segment(code: Column, number: int) -> Column:
    return F.shiftrightunsigned(code, number * BITS).bitwiseAND(F.lit((1 << BITS) - 1)).cast("int")


def search(codes: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest ``codes`` of each query, or all if there are fewer, as (query_id, rank, neighbour_id, distance).

    Both tables have ``id`` and ``code``.  Ties go to the smaller id, and a query never
    finds its own id.  Rows with a null id or code take no part; repeated rows count once.
    """
    codes = codes.select("id", "code").dropna().distinct()
    queries = settled(queries.select(F.col("id").alias("query_id"), F.col("code").alias("query")).dropna().distinct())
    # Of equal codes only the smallest k + 1 ids can ever be among a query's nearest.
    same = Window.partitionBy("code").orderBy("id")
    codes = codes.withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1)
    grouped = settled(codes.groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    segments = F.explode(F.array(*(F.struct(F.lit(s).alias("part"), segment(F.col("code"), s).alias("value")) for s in range(SEGMENTS))))
    index = settled(grouped.select("code", segments.alias("s")).select("s.part", "s.value", "code"))
    total = grouped.agg(F.sum(F.size("ids"))).first()[0] or 0
    # A query's own rows are no neighbours of it.
    own = codes.groupBy(F.col("id").alias("query_id")).agg(F.count("*").alias("own"))
    possible = F.least(F.lit(k), F.lit(total) - F.coalesce("own", F.lit(0)))
    queries = settled(queries.join(own, "query_id", "left").select("query_id", "query", possible.alias("last")).where("last > 0"))

    best, active = None, queries
    for radius in range(BITS + 1):
        flips = F.filter(F.sequence(F.lit(0), F.lit((1 << BITS) - 1)), lambda mask: F.bit_count(mask) == radius)
        probes = (
            active.select("*", F.explode(F.array(*(F.struct(F.lit(s).alias("part"), segment(F.col("query"), s).alias("own")) for s in range(SEGMENTS)))).alias("s"))
            .select("query_id", "query", "s.part", "s.own", F.explode(flips).alias("mask"))
            .select("query_id", "query", "part", F.col("own").bitwiseXOR(F.col("mask")).alias("value"))
        )
        distance = F.bit_count(F.col("query").bitwiseXOR(F.col("code")))
        found = probes.join(index, ["part", "value"]).select("query_id", "code", distance.alias("distance")).distinct()
        pairs = found.join(grouped, "code").select("query_id", F.explode("ids").alias("neighbour_id"), "distance").where("query_id <> neighbour_id")
        pairs = pairs if best is None else pairs.unionByName(best.drop("rank")).distinct()
        order = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
        best = settled(pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
        covered = SEGMENTS * (radius + 1) - 1
        done = best.join(active, "query_id").where((F.col("rank") == F.col("last")) & (F.col("distance") <= covered)).select("query_id")
        active = settled(active.join(done, "query_id", "left_anti"))
        if active.isEmpty():
            break
    return best.select("query_id", "rank", "neighbour_id", "distance")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest sign codes of every hundredth vector among all vectors."""
    vectors = read_table(spark, data_dir, "embeddings")
    codes = settled(vectors.select(F.col("vec_id").cast("bigint").alias("id"), sign_code(F.col("embedding")).alias("code")))
    return search(codes, codes.where(F.col("id") % 100 == 0))
