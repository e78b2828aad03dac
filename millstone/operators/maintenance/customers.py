"""Customer maintenance: add, full update and guarded delete."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millstone import schema
from millstone.functions.parsing import clean, errors_array, parse_enum, parse_id
from millstone.operators.listings import CUSTOMER_COLUMNS
from millstone.operators.maintenance.common import (
    APPLIED, INVALID, NOT_FOUND, Change, append_rows, empty_errors, exists_in, first_applied_delete, is_valid, keep,
    latest_per, named_ids, named_status, new_ids, outcome, replace_rows, ts, with_error,
)
from millstone.operators.maintenance.sales import _deletions
from millstone.sources.tables import Tables

EDITABLE = ["full_name", "customer_type", "business_name", "contact", "whatsapp", "email", "address",
            "province_id", "city_id", "town_id"]


def parse_customer_forms(t: Tables, forms: DataFrame) -> DataFrame:
    """Typed customer fields plus ``errors``.

    Invalid when the type is not B2B or B2C; name or contact is blank; a
    location id is missing, unparseable or unknown; the city lies outside the
    province or the town outside the city; a B2B form lacks a business name;
    or a text exceeds its column length.  B2C customers store no business name.
    """
    typed = forms.select(
        "seq", "action", parse_id("customer_id").alias("target"),
        clean("full_name").alias("full_name"),
        parse_enum("customer_type", schema.CUSTOMER_TYPES).alias("customer_type"),
        clean("business_name").alias("business_name_in"),
        clean("contact").alias("contact"), clean("whatsapp").alias("whatsapp"),
        clean("email").alias("email"), clean("address").alias("address"),
        parse_id("province_id").alias("province_id"), parse_id("city_id").alias("city_id"),
        parse_id("town_id").alias("town_id"))
    provinces = t.provinces.select("id").distinct().withColumn("province_known", F.lit(True))
    cities = t.cities.select(F.col("id").alias("city_id"), F.col("province_id").alias("city_province"))
    towns = t.towns.select(F.col("id").alias("town_id"), F.col("city_id").alias("town_city"))
    typed = (typed.join(provinces.withColumnRenamed("id", "province_id"), "province_id", "left")
             .join(cities, "city_id", "left").join(towns, "town_id", "left"))
    limits = schema.TEXT_LIMITS["customers"]
    too_long = {c: F.coalesce(F.char_length(c if c != "business_name" else "business_name_in") > n, F.lit(False))
                for c, n in limits.items()}
    checks = [
        ("customer_type", F.col("customer_type").isNull()),
        ("full_name", F.col("full_name").isNull() | too_long["full_name"]),
        ("contact", F.col("contact").isNull() | too_long["contact"]),
        ("province_id", F.col("province_id").isNull() | F.col("province_known").isNull()),
        ("city_id", F.col("city_id").isNull() | F.col("city_province").isNull()
         | F.coalesce(F.col("city_province") != F.col("province_id"), F.lit(False))),
        ("town_id", F.col("town_id").isNull() | F.col("town_city").isNull()
         | F.coalesce(F.col("town_city") != F.col("city_id"), F.lit(False))),
        # A B2C form's business name is discarded, but it is checked like any other.
        ("business_name", (F.coalesce(F.col("customer_type") == "B2B", F.lit(False))
                           & F.col("business_name_in").isNull()) | too_long["business_name"]),
        ("whatsapp", too_long["whatsapp"]),
        ("email", too_long["email"]),
    ]
    return typed.withColumn("errors", errors_array(checks)).withColumn(
        "business_name", F.when(F.col("customer_type") == "B2C", F.lit(None).cast("string"))
        .otherwise(F.col("business_name_in")))


def add_customers(t: Tables, batch: DataFrame, now: dt.datetime, materialize=None) -> Change:
    """Validate and append new customers; no duplicate check."""
    forms = parse_customer_forms(t, batch.where(F.col("action") == "add"))
    forms = keep(forms.withColumn("new_id", F.when(is_valid(), new_ids(t.customers))), materialize)
    status = F.when(is_valid(), F.lit(APPLIED)).otherwise(F.lit(INVALID))
    outcomes = forms.select(*outcome(status, F.col("errors"), F.col("new_id")))
    accepted = forms.where(is_valid()).select("seq", *EDITABLE)
    table = append_rows(t.customers.select(*CUSTOMER_COLUMNS), accepted, now)
    created = forms.where(is_valid()).select(
        F.col("new_id").alias("id"), *EDITABLE, ts(now).alias("created_at"), ts(now).alias("updated_at"))
    return Change({"customers": table}, outcomes, created.select(*CUSTOMER_COLUMNS))


def update_customers(t: Tables, batch: DataFrame, now: dt.datetime, materialize=None) -> Change:
    """The latest valid edit per existing customer replaces all ten editable
    fields; omitted optional fields become null; created_at is kept."""
    forms = parse_customer_forms(t, batch.where(F.col("action") == "update"))
    forms = forms.withColumn("errors", F.array_sort(F.array_compact(F.array_distinct(F.concat(
        "errors", F.array(F.when(F.col("target").isNull(), F.lit("customer_id"))))))))
    forms = keep(exists_in(forms, "target", t.customers, "known"), materialize)
    status = F.when(~is_valid(), F.lit(INVALID)).when(~F.col("known"), F.lit(NOT_FOUND)).otherwise(F.lit(APPLIED))
    outcomes = forms.select(*outcome(status, F.col("errors"), F.col("target")))
    winners = latest_per(forms.where(is_valid() & F.col("known")).withColumnRenamed("target", "id"), "id", EDITABLE)
    changed = keep(winners.join(t.customers.select("id", "created_at"), "id", "inner")
                   .withColumn("updated_at", ts(now)).select(*CUSTOMER_COLUMNS), materialize)
    return Change({"customers": replace_rows(t.customers, changed, CUSTOMER_COLUMNS)}, outcomes, changed)


def delete_customers(t: Tables, batch: DataFrame, materialize=None) -> Change:
    """Delete customers that no sale names; others are ``blocked``."""
    outcomes = _deletions(batch, "delete", "customer_id", t.customers, t.sale_records, "customer_id",
                          materialize)
    gone = outcomes.where(F.col("status") == APPLIED).select("id")
    table = t.customers.join(gone, "id", "left_anti").select(*CUSTOMER_COLUMNS)
    return Change({"customers": table}, outcomes, gone)


def apply_customer_requests(t: Tables, batch: DataFrame, now: dt.datetime, materialize=None) -> Change:
    """Apply a mixed batch (add, update, delete) in seq order.

    Each request is judged like the single-action jobs do, on the customers that
    lower seqs left.  Created customers are never named by requests.  The changed rows
    carry ``present``, false for deleted customers.
    """
    forms = parse_customer_forms(t, batch)
    no_target = F.col("target").isNull()
    errors = (F.when(F.col("action") == "add", F.col("errors"))
              .when(F.col("action") == "update", with_error(no_target, "customer_id"))
              .when(F.col("action") == "delete", F.when(no_target, F.array(F.lit("customer_id"))).otherwise(empty_errors()))
              .otherwise(F.array(F.lit("action"))))
    forms = exists_in(forms.withColumn("errors", errors), "target", t.known("customers"), "known")
    buyers = t.sale_records.join(named_ids(batch, "customer_id", "customer_id", materialize), "customer_id", "left_semi")
    forms = keep(exists_in(forms, "target", buyers.select("customer_id").distinct(), "blocked", table_key="customer_id"), materialize)
    adds = F.col("action") == "add"
    forms = first_applied_delete(forms, "target").withColumn(
        "status", F.when(adds & is_valid(), F.lit(APPLIED)).otherwise(named_status(~F.col("known"))))
    done = F.col("status") == APPLIED
    new_id = new_ids(t.highest.get("customers", t.customers))
    forms = keep(forms.withColumn("id", F.when(done, F.when(adds, new_id).otherwise(F.col("target")))), materialize)

    columns = [c for c in CUSTOMER_COLUMNS if c not in ("id", "created_at", "updated_at")]
    stamped = [ts(now).alias("updated_at"), F.lit(True).alias("present")]
    created = forms.where(done & adds).select("id", *columns, ts(now).alias("created_at"), *stamped)
    edits = latest_per(forms.where(done & (F.col("action") == "update") & F.col("delete_seq").isNull()), "id", columns)
    edited = edits.join(t.customers.select("id", "created_at"), "id").select("id", *columns, "created_at", *stamped)
    gone = forms.where(done & (F.col("action") == "delete")).select("id")
    deleted = t.customers.select(*CUSTOMER_COLUMNS).join(gone, "id", "left_semi").withColumn("present", F.lit(False))
    rows = created.unionByName(edited).unionByName(deleted)
    return Change({}, forms.select("seq", "action", "id", "status", "errors"), rows)
