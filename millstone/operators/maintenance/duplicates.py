"""People registered more than once."""

from __future__ import annotations

import unicodedata
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millstone.operators.components import components
from millstone.operators.listings import normalized_email
from millstone.sources.tables import Tables


def name_key(name: str) -> Column:
    """A name without regard to case, outer and repeated blanks, and how accents are written.

    Spark has no function that composes accents, so Python does it in Arrow batches.
    """

    @F.arrow_udf("string")
    def key(names: pa.Array) -> pa.Array:
        def one(text: str | None) -> str | None:
            return text and unicodedata.normalize("NFC", unicodedata.normalize("NFC", " ".join(text.split())).lower())

        return pa.array([one(text) for text in names.to_pylist()], pa.string())

    return key(F.col(name))


def phone_key(phone: str) -> Column:
    """A phone number's ASCII digits; the country code +92 reads as 0."""
    return F.regexp_replace(F.regexp_replace(F.regexp_replace(phone, r"^\s+", ""), r"^\+92", "0"), "[^0-9]", "")


def master_ids(customers: DataFrame) -> DataFrame:
    """``id`` and ``master_id``, the lowest id among all records of the same person.

    Two records are the same person's if their names agree and they share a phone number
    (contact or whatsapp, either way round) or an email, also through other records.  Null,
    blank and digitless values match nothing.
    """
    named = customers.select(
        "id", name_key("full_name").alias("name"), phone_key("contact").alias("contact"),
        phone_key("whatsapp").alias("whatsapp"), normalized_email("email").alias("email"))
    ways = [named.select("id", "name", F.lit(kind).alias("kind"), F.col(c).alias("value"))
            for c, kind in (("contact", "phone"), ("whatsapp", "phone"), ("email", "email"))]
    shared = reduce(DataFrame.unionByName, ways).where("name != '' and value != ''")
    key = ["name", "kind", "value"]
    # Records that share a value are linked with the lowest of them, not with each other.
    lowest = shared.groupBy(*key).agg(F.min("id").alias("b"), F.max("id").alias("highest")).where("b < highest")
    links = shared.join(lowest, key).select(F.col("id").alias("a"), "b").where("a != b")
    return (customers.select("id").join(components(links), "id", "left")
            .select("id", F.coalesce("component", "id").alias("master_id")))


def moved_sales(t: Tables, masters: DataFrame) -> DataFrame:
    """The sales of records that aren't their person's master, with ``master_id``."""
    others = masters.where("id != master_id").select(F.col("id").alias("customer_id"), "master_id")
    # Few records are merged, so their sales are found before repeated deliveries collapse.
    return t.sale_records.join(others, "customer_id").dropDuplicates(["id"])
