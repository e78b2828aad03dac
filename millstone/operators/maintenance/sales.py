"""Sale maintenance: record, amend, change payment status, delete, and a
whole mixed batch applied in arrival order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millstone import schema
from millstone.functions.parsing import clean, errors_array, parse_enum, parse_id, parse_number, supplied
from millstone.functions.pricing import priced
from millstone.operators.listings import SALE_COLUMNS
from millstone.operators.maintenance.common import (
    APPLIED, INVALID, NOT_FOUND, Change, append_rows, empty_errors, exists_in, is_valid, keep, latest_per,
    named_ids, new_ids, outcome, replace_rows, ts,
)
from millstone.sources.tables import Tables

EDITABLE = ["customer_id", "product_id", "quantity", "price_per_unit", "tax_rate", "payment_type",
            "payment_status", "sales_channel", "sales_agent_id", "notes"]
AMOUNTS = ["subtotal", "tax_amount", "total_price"]


def _zero_or_null(c: Column) -> Column:
    return c.isNull() | (c == 0)


def parse_sale_forms(t: Tables, forms: DataFrame) -> DataFrame:
    """Typed sale fields, stored amounts and ``errors`` for new-sale style forms.

    A form is invalid when a required field is null, blank, zero or
    unparseable, an enum is outside its domain, a supplied tax rate is
    unparseable, a referenced customer, product or agent is unknown, or an
    amount does not fit its column.  Negatives are legal; an omitted rate is 0.
    """
    typed = forms.select(
        "seq", "action",
        parse_id("sale_id").alias("sale_id"),
        parse_id("customer_id").alias("customer_id"),
        parse_id("product_id").alias("product_id"),
        parse_number("quantity", "decimal(10,2)").alias("quantity"),
        parse_number("price_per_unit", "decimal(10,2)").alias("price_per_unit"),
        parse_number("tax_rate", "decimal(5,2)").alias("rate_in"),
        supplied("tax_rate").alias("rate_supplied"),
        parse_enum("payment_type", schema.PAYMENT_TYPES).alias("payment_type"),
        parse_enum("payment_status", schema.PAYMENT_STATUSES).alias("payment_status"),
        parse_enum("sales_channel", schema.SALES_CHANNELS).alias("sales_channel"),
        parse_id("sales_agent_id").alias("sales_agent_id"),
        clean("notes").alias("notes"),
        F.col("sale_id").alias("raw_sale_id"),
    )
    typed = exists_in(typed, "customer_id", t.known("customers"), "customer_known")
    typed = exists_in(typed, "product_id", t.known("products"), "product_known")
    typed = exists_in(typed, "sales_agent_id", t.known("sales_agents"), "agent_known")
    typed = typed.withColumn(
        "tax_rate", F.coalesce(F.col("rate_in"), F.lit(0).cast("decimal(5,2)")))
    amounts = priced(F.col("quantity"), F.col("price_per_unit"), F.col("tax_rate"))
    typed = typed.select("*", *[amounts[a].alias(a) for a in AMOUNTS])
    overflow = F.col("quantity").isNotNull() & F.col("price_per_unit").isNotNull() & (
        F.col("subtotal").isNull() | F.col("tax_amount").isNull() | F.col("total_price").isNull())
    checks = [
        ("customer_id", F.col("customer_id").isNull() | ~F.col("customer_known")),
        ("product_id", F.col("product_id").isNull() | ~F.col("product_known")),
        ("quantity", _zero_or_null(F.col("quantity"))),
        ("price_per_unit", _zero_or_null(F.col("price_per_unit"))),
        ("tax_rate", F.col("rate_supplied") & F.col("rate_in").isNull()),
        ("payment_type", F.col("payment_type").isNull()),
        ("payment_status", F.col("payment_status").isNull()),
        ("sales_channel", F.col("sales_channel").isNull()),
        ("sales_agent_id", F.col("sales_agent_id").isNull() | ~F.col("agent_known")),
        ("total_price", overflow),
    ]
    return typed.withColumn("errors", errors_array(checks))


def sale_form_problems(t: Tables, batch: DataFrame) -> DataFrame:
    """Every failed field of each new-sale form (action ``add``), applying nothing.

    One row per form and failed field: ``seq``, ``field`` and ``problem`` -
    ``missing`` (null or blank), ``unparseable``, ``zero`` (quantity or price
    equal to 0), ``domain`` (enum outside its values) or ``unknown`` (a parsed
    customer, product or agent id with no row).  The tax rate is optional
    but must parse when given.  Valid forms give no row.
    """
    forms = batch.where(F.col("action") == "add")
    typed = forms.select(
        "seq",
        *[c for f in ("customer_id", "product_id", "sales_agent_id")
          for c in (supplied(f).alias(f"{f}_given"), parse_id(f).alias(f))],
        *[c for f, typ in (("quantity", "decimal(10,2)"), ("price_per_unit", "decimal(10,2)"),
                           ("tax_rate", "decimal(5,2)"))
          for c in (supplied(f).alias(f"{f}_given"), parse_number(f, typ).alias(f))],
        *[c for f, dom in (("payment_type", schema.PAYMENT_TYPES), ("payment_status", schema.PAYMENT_STATUSES),
                           ("sales_channel", schema.SALES_CHANNELS))
          for c in (supplied(f).alias(f"{f}_given"), parse_enum(f, dom).alias(f))])
    typed = exists_in(typed, "customer_id", t.customers, "customer_id_known")
    typed = exists_in(typed, "product_id", t.products, "product_id_known")
    typed = exists_in(typed, "sales_agent_id", t.sales_agents, "sales_agent_id_known")

    def problem(field: str, parsed_problem: str, last: tuple[str, Column] | None = None) -> Column:
        rule = (F.when(~F.col(f"{field}_given"), F.lit("missing"))
                .when(F.col(field).isNull(), F.lit(parsed_problem)))
        if last is not None:
            rule = rule.when(last[1], F.lit(last[0]))
        return F.struct(F.lit(field).alias("field"), rule.alias("problem"))

    checks = [
        *[problem(f, "unparseable", ("unknown", ~F.col(f"{f}_known")))
          for f in ("customer_id", "product_id", "sales_agent_id")],
        *[problem(f, "unparseable", ("zero", F.col(f) == 0)) for f in ("quantity", "price_per_unit")],
        *[problem(f, "domain") for f in ("payment_type", "payment_status", "sales_channel")],
        F.struct(F.lit("tax_rate").alias("field"),
                 F.when(F.col("tax_rate_given") & F.col("tax_rate").isNull(), F.lit("unparseable")).alias("problem")),
    ]
    return (typed.select("seq", F.explode(F.array(*checks)).alias("c"))
            .where(F.col("c.problem").isNotNull())
            .select("seq", "c.field", "c.problem"))


def record_sales(t: Tables, batch: DataFrame, now: dt.datetime, materialize=None) -> Change:
    """Validate, price and append new sale forms (action ``add``).

    Forms posted twice are two sales.  The outcome carries the new id and the
    stored amounts of applied forms.
    """
    forms = parse_sale_forms(t, batch.where(F.col("action") == "add"))
    forms = keep(forms.withColumn("new_id", F.when(is_valid(), new_ids(t.sale_records))), materialize)
    ok = is_valid()
    outcomes = forms.select(
        "seq", F.when(ok, F.lit(APPLIED)).otherwise(F.lit(INVALID)).alias("status"), "errors",
        F.col("new_id").alias("id"),
        *[F.when(ok, F.col(a)).alias(a) for a in AMOUNTS])
    created = forms.where(ok).select(
        F.col("new_id").alias("id"), *[c for c in SALE_COLUMNS if c not in ("id", "created_at", "updated_at")],
        ts(now).alias("created_at"), ts(now).alias("updated_at"))
    accepted = forms.where(ok).select("seq", *[c for c in SALE_COLUMNS if c not in ("id", "created_at", "updated_at")])
    table = append_rows(t.sales.select(*SALE_COLUMNS), accepted, now)
    return Change({"sales": table}, outcomes, created.select(*SALE_COLUMNS))


def amend_sales(t: Tables, batch: DataFrame, now: dt.datetime, materialize=None) -> Change:
    """Replace the editable fields of existing sales; the valid amendment with
    the highest seq wins, and all three amounts are recomputed and stored."""
    forms = parse_sale_forms(t, batch.where(F.col("action") == "amend"))
    forms = forms.withColumn("errors", F.array_sort(F.array_distinct(F.concat(
        "errors", F.array(F.when(F.col("sale_id").isNull(), F.lit("sale_id"))))))) \
        .withColumn("errors", F.array_compact("errors"))
    forms = keep(exists_in(forms, "sale_id", t.sale_records, "sale_known"), materialize)
    status = (F.when(~is_valid(), F.lit(INVALID)).when(~F.col("sale_known"), F.lit(NOT_FOUND))
              .otherwise(F.lit(APPLIED)))
    outcomes = forms.select(*outcome(status, F.col("errors"), F.col("sale_id")))
    winners = latest_per(forms.where(is_valid() & F.col("sale_known")).withColumnRenamed("sale_id", "id"), "id",
                         ["seq", *EDITABLE, *AMOUNTS])
    kept = t.sales.select("id", "created_at")
    changed = keep(winners.join(kept, "id", "inner").withColumn("updated_at", ts(now)).select(*SALE_COLUMNS),
                   materialize)
    return Change({"sales": replace_rows(t.sales, changed, SALE_COLUMNS)}, outcomes, changed)


def set_payment_status(t: Tables, batch: DataFrame, now: dt.datetime, materialize=None) -> Change:
    """Change only the payment status of existing sales; any transition is
    allowed and the highest valid seq wins."""
    forms = batch.where(F.col("action") == "status").select(
        "seq", parse_id("sale_id").alias("sale_id"),
        parse_enum("payment_status", schema.PAYMENT_STATUSES).alias("new_status"))
    forms = forms.withColumn("errors", errors_array([
        ("sale_id", F.col("sale_id").isNull()), ("payment_status", F.col("new_status").isNull())]))
    forms = keep(exists_in(forms, "sale_id", t.sale_records, "sale_known"), materialize)
    status = (F.when(~is_valid(), F.lit(INVALID)).when(~F.col("sale_known"), F.lit(NOT_FOUND))
              .otherwise(F.lit(APPLIED)))
    outcomes = forms.select(*outcome(status, F.col("errors"), F.col("sale_id")))
    winners = latest_per(forms.where(is_valid() & F.col("sale_known")).withColumnRenamed("sale_id", "id"), "id",
                         ["new_status"])
    current = t.sales.select(*SALE_COLUMNS)
    changed_full = keep(current.join(winners, "id", "inner")
                        .withColumn("previous_status", F.col("payment_status"))
                        .withColumn("payment_status", F.col("new_status"))
                        .withColumn("updated_at", ts(now)), materialize)
    rows = changed_full.select("id", "previous_status", "payment_status", "updated_at")
    table = replace_rows(t.sales, changed_full.select(*SALE_COLUMNS), SALE_COLUMNS)
    return Change({"sales": table}, outcomes, rows)


def _deletions(batch: DataFrame, action: str, id_field: str, table: DataFrame,
               blockers: DataFrame | None = None, blocker_key: str | None = None,
               materialize=None) -> DataFrame:
    """Outcomes of hard deletes in seq order: invalid, not_found (unknown or
    already deleted by a lower seq), blocked (still referenced), applied."""
    reqs = batch.where(F.col("action") == action).select("seq", parse_id(id_field).alias("target"))
    reqs = exists_in(reqs, "target", table, "known")
    if blockers is not None:
        refs = blockers.select(F.col(blocker_key).alias("target")).distinct().withColumn("blocked", F.lit(True))
        reqs = reqs.join(refs, "target", "left")
    else:
        reqs = reqs.withColumn("blocked", F.lit(None).cast("boolean"))
    reqs = reqs.withColumn("blocked", F.coalesce("blocked", F.lit(False)))
    first = (reqs.where(F.col("target").isNotNull() & F.col("known") & ~F.col("blocked"))
             .groupBy("target").agg(F.min("seq").alias("first_seq")))
    reqs = reqs.join(first, "target", "left")
    status = (F.when(F.col("target").isNull(), F.lit(INVALID))
              .when(~F.col("known"), F.lit(NOT_FOUND))
              .when(F.col("blocked"), F.lit("blocked"))
              .when(F.col("seq") == F.col("first_seq"), F.lit(APPLIED))
              .otherwise(F.lit(NOT_FOUND)))
    errors = F.when(F.col("target").isNull(), F.array(F.lit(id_field))).otherwise(F.array().cast("array<string>"))
    return keep(reqs.select(*outcome(status, errors, F.col("target"))), materialize)


def delete_sales(t: Tables, batch: DataFrame, materialize=None) -> Change:
    """Hard-delete sales; deleting twice leaves the table as deleting once."""
    outcomes = _deletions(batch, "delete", "sale_id", t.sale_records, materialize=materialize)
    gone = outcomes.where(F.col("status") == APPLIED).select("id")
    table = t.sales.join(gone, "id", "left_anti").select(*SALE_COLUMNS)
    return Change({"sales": table}, outcomes, gone)


def judged_requests(t: Tables, batch: DataFrame) -> DataFrame:
    """Typed requests of all four actions with their ``errors``; whether the sale that they name exists is left open."""
    reqs = parse_sale_forms(t, batch)
    amend_errors = F.array_compact(F.array_sort(F.array_distinct(F.concat(
        "errors", F.array(F.when(F.col("sale_id").isNull(), F.lit("sale_id")))))))
    status_errors = errors_array([("sale_id", F.col("sale_id").isNull()),
                                  ("payment_status", F.col("payment_status").isNull())])
    delete_errors = F.when(F.col("sale_id").isNull(), F.array(F.lit("sale_id"))).otherwise(empty_errors())
    return reqs.withColumn("errors", F.when(F.col("action") == "add", F.col("errors"))
                           .when(F.col("action") == "amend", amend_errors)
                           .when(F.col("action") == "status", status_errors)
                           .when(F.col("action") == "delete", delete_errors)
                           .otherwise(F.array(F.lit("action"))))


def apply_sale_requests(t: Tables, batch: DataFrame, now: dt.datetime, materialize=None) -> Change:
    """Apply a mixed batch (add, amend, status, delete) in seq order.

    Created sales are never targeted later in the batch, and the base is
    only ever reduced by deletes, so a request's target exists at its moment
    exactly when it exists in the base and no lower-seq valid delete removed
    it.  The sequential fold per sale therefore reduces to aggregates: the
    first valid delete, the latest amendment before it (editable fields and
    amounts) and the latest amendment or status change before it (payment
    status).
    """
    # Judged once: the first-delete aggregate below is derived from this
    # frame and joined back to it.
    named = named_ids(batch, "sale_id", materialize=materialize)
    known = t.known("sale_records").join(named, "id", "left_semi")
    reqs = keep(exists_in(judged_requests(t, batch), "sale_id", known, "sale_known"), materialize)
    targeted = F.col("action").isin("amend", "status", "delete") & is_valid() & F.col("sale_known")
    first_delete = (reqs.where(targeted & (F.col("action") == "delete"))
                    .groupBy("sale_id").agg(F.min("seq").alias("delete_seq")))
    reqs = reqs.join(first_delete, "sale_id", "left")
    live = F.col("delete_seq").isNull() | (F.col("seq") <= F.col("delete_seq"))
    applies = (F.col("action") == "add") & is_valid() | (targeted & live)
    status = F.when(~is_valid(), F.lit(INVALID)).when(applies, F.lit(APPLIED)).otherwise(F.lit(NOT_FOUND))
    reqs = reqs.withColumn("new_id", F.when((F.col("action") == "add") & is_valid(), new_ids(t.highest.get("sales", t.sale_records))))
    reqs = keep(reqs.withColumn("applies", applies).withColumn("status", status), materialize)
    applies, status = F.col("applies"), F.col("status")
    outcomes = reqs.select("seq", "action", F.coalesce("new_id", "sale_id").alias("id"), status.alias("status"),
                           "errors")

    edits = reqs.where(targeted & live & (F.col("action") != "delete"))
    per_sale = edits.groupBy("sale_id").agg(
        F.max_by(F.struct(*EDITABLE, *AMOUNTS), F.when(F.col("action") == "amend", F.col("seq"))).alias("amend"),
        F.max_by(F.col("payment_status"), F.col("seq")).alias("last_status"))
    deleted = first_delete.select("sale_id", F.lit(True).alias("deleted"))
    touched = per_sale.join(deleted, "sale_id", "full").withColumnRenamed("sale_id", "id")
    base = t.sales.select(*SALE_COLUMNS)
    merged = base.join(named, "id", "left_semi").join(touched, "id", "inner")
    has_amend = F.col("amend").isNotNull()
    has_edit = has_amend | F.col("last_status").isNotNull()
    cols = []
    for c in SALE_COLUMNS:
        if c in EDITABLE + AMOUNTS and c != "payment_status":
            cols.append(F.when(has_amend, F.col(f"amend.{c}")).otherwise(F.col(c)).alias(c))
        elif c == "payment_status":
            cols.append(F.when(F.col("last_status").isNotNull(), F.col("last_status")).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.when(has_edit, ts(now)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    changed = merged.select(*cols, (~F.coalesce(F.col("deleted"), F.lit(False))).alias("present"))
    created = reqs.where((F.col("action") == "add") & is_valid()).select(
        F.col("new_id").alias("id"), *[c for c in SALE_COLUMNS if c not in ("id", "created_at", "updated_at")],
        ts(now).alias("created_at"), ts(now).alias("updated_at"), F.lit(True).alias("present"))
    rows = keep(changed.unionByName(created.select(*SALE_COLUMNS, "present")), materialize)
    survivors = base.join(touched.select("id"), "id", "left_anti")
    table = survivors.unionByName(rows.where("present").select(*SALE_COLUMNS))
    return Change({"sales": table}, outcomes, rows)
