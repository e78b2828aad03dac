"""Batch maintenance jobs: apply a request batch of a data folder to its
tables, write the new tables and the outcomes into one run folder, commit
the run only after everything is written, and return the job's result as
read back from the written files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from millstone.functions.permissions import effective_permissions as permission_table
from millstone.operators.maintenance import agents, customers, products, sales
from millstone.operators.maintenance.common import Change
from millstone.operators.maintenance.reseed import reseed_cities as reseed
from millstone.plans.defaults import BATCH_TIME
from millstone.session import checkpoint_root
from millstone.sources import sinks
from millstone.sources.tables import Tables


def checkpointed(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared checkpoint folder; cuts the
    lineage of a batch-sized frame that several outputs read."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def publish(spark: SparkSession, job: str, change: Change, result: str = "rows") -> DataFrame:
    """Write every new table, the outcomes and the changed rows of ``change``
    under one fresh run folder and commit it; a failure before the commit
    leaves no adopted output.  Returns the ``result`` dataset read back."""
    run = sinks.new_run(spark, job)
    for name, df in change.tables.items():
        # Rebalanced so adaptive execution writes well-sized files whatever
        # partitioning the last join or union left behind.
        sinks.write_parquet(df.hint("rebalance"), f"{run}/{name}")
    sinks.write_parquet(change.outcomes, f"{run}/outcomes")
    if result == "rows" and change.rows is not change.outcomes:
        sinks.write_parquet(change.rows, f"{run}/rows")
    sinks.commit(spark, run)
    return spark.read.parquet(f"{run}/{'outcomes' if change.rows is change.outcomes else result}")


def record_sales(spark: SparkSession, data_dir: str, now: dt.datetime = BATCH_TIME) -> DataFrame:
    """Validate, price and append the batch's new-sale forms; returns one outcome per form."""
    t = Tables(spark, data_dir)
    return publish(spark, "record_sales", sales.record_sales(t, t.sale_requests, now, checkpointed), "outcomes")


def amend_sales(spark: SparkSession, data_dir: str, now: dt.datetime = BATCH_TIME) -> DataFrame:
    """Apply the batch's sale amendments; returns the amended sales."""
    t = Tables(spark, data_dir)
    return publish(spark, "amend_sales", sales.amend_sales(t, t.sale_requests, now, checkpointed))


def set_payment_status(spark: SparkSession, data_dir: str, now: dt.datetime = BATCH_TIME) -> DataFrame:
    """Apply the batch's payment-status changes; returns the changed sales."""
    t = Tables(spark, data_dir)
    return publish(spark, "set_payment_status", sales.set_payment_status(t, t.sale_requests, now, checkpointed))


def delete_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard-delete the sales named in the batch; returns one outcome per request."""
    t = Tables(spark, data_dir)
    return publish(spark, "delete_sales", sales.delete_sales(t, t.sale_requests, checkpointed), "outcomes")


def apply_sale_requests(spark: SparkSession, data_dir: str, now: dt.datetime = BATCH_TIME) -> DataFrame:
    """Apply the whole mixed sale batch in seq order; returns every touched sale."""
    t = Tables(spark, data_dir)
    return publish(spark, "apply_sale_requests", sales.apply_sale_requests(t, t.sale_requests, now, checkpointed))


def validate_sale_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every failed field of each new-sale form in the batch; nothing is applied."""
    t = Tables(spark, data_dir)
    return sales.sale_form_problems(t, t.sale_requests)


def add_customers(spark: SparkSession, data_dir: str, now: dt.datetime = BATCH_TIME) -> DataFrame:
    """Validate and append the batch's new customers; returns one outcome per form."""
    t = Tables(spark, data_dir)
    change = customers.add_customers(t, t.customer_requests, now, checkpointed)
    return publish(spark, "add_customers", change, "outcomes")


def update_customers(spark: SparkSession, data_dir: str, now: dt.datetime = BATCH_TIME) -> DataFrame:
    """Apply the batch's full customer edits; returns the edited customers."""
    t = Tables(spark, data_dir)
    return publish(spark, "update_customers", customers.update_customers(t, t.customer_requests, now, checkpointed))


def delete_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete customers without sales named in the batch; returns one outcome per request."""
    t = Tables(spark, data_dir)
    change = customers.delete_customers(t, t.customer_requests, checkpointed)
    return publish(spark, "delete_customers", change, "outcomes")


def add_products(spark: SparkSession, data_dir: str, now: dt.datetime = BATCH_TIME) -> DataFrame:
    """Validate, default and append the batch's new products; returns one outcome per form."""
    t = Tables(spark, data_dir)
    return publish(spark, "add_products", products.add_products(t, t.product_requests, now, checkpointed), "outcomes")


def update_products(spark: SparkSession, data_dir: str, now: dt.datetime = BATCH_TIME) -> DataFrame:
    """Apply the batch's full product replacements; returns the replaced products."""
    t = Tables(spark, data_dir)
    return publish(spark, "update_products", products.update_products(t, t.product_requests, now, checkpointed))


def reprice_products(spark: SparkSession, data_dir: str, now: dt.datetime = BATCH_TIME) -> DataFrame:
    """Apply the batch's catalog price changes; returns old and new prices."""
    t = Tables(spark, data_dir)
    return publish(spark, "reprice_products", products.reprice_products(t, t.product_requests, now, checkpointed))


def deactivate_products(spark: SparkSession, data_dir: str, now: dt.datetime = BATCH_TIME) -> DataFrame:
    """Clear the active flag of products named in the batch; returns one outcome per request."""
    t = Tables(spark, data_dir)
    return publish(spark, "deactivate_products", products.deactivate_products(t, t.product_requests, now, checkpointed),
                   "outcomes")


def assign_agents(spark: SparkSession, data_dir: str, now: dt.datetime = BATCH_TIME) -> DataFrame:
    """Make the batch's users agents; returns one outcome per request."""
    t = Tables(spark, data_dir)
    return publish(spark, "assign_agents", agents.assign_agents(t, t.agent_requests, now, checkpointed), "outcomes")


def patch_agents(spark: SparkSession, data_dir: str, now: dt.datetime = BATCH_TIME) -> DataFrame:
    """Apply the batch's partial agent edits; returns the patched agents."""
    t = Tables(spark, data_dir)
    return publish(spark, "patch_agents", agents.patch_agents(t, t.agent_requests, now, checkpointed))


def delete_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete agents without sales named in the batch; returns one outcome per request."""
    t = Tables(spark, data_dir)
    return publish(spark, "delete_agents", agents.delete_agents(t, t.agent_requests, checkpointed), "outcomes")


def onboard_agents(spark: SparkSession, data_dir: str, now: dt.datetime = BATCH_TIME) -> DataFrame:
    """Both new tables are written into one run folder, committed together."""
    t = Tables(spark, data_dir)
    return publish(spark, "onboard_agents", agents.onboard_agents(t, t.agent_requests, now, checkpointed), "outcomes")


def reseed_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the city table onto itself, keyed on province and name."""
    t = Tables(spark, data_dir)
    result = reseed(t.cities, t.cities)
    run = sinks.new_run(spark, "reseed_cities")
    sinks.write_parquet(result, f"{run}/cities")
    sinks.commit(spark, run)
    return spark.read.parquet(f"{run}/cities")


def effective_permissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One allow or deny row per user, page and action."""
    return permission_table(Tables(spark, data_dir).users)


# The same results written as DuckDB SQL over the raw tables: an independent check used by the tests.
def _id(col: str) -> str:
    """Positive integer id from form text, else NULL."""
    return (f"(CASE WHEN regexp_full_match(trim({col}), '[0-9]+') AND TRY_CAST(trim({col}) AS BIGINT) > 0 "
            f"THEN TRY_CAST(trim({col}) AS BIGINT) END)")


def _num(col: str, typ: str) -> str:
    return (f"(CASE WHEN regexp_full_match(trim({col}), '-?[0-9]+(\\.[0-9]{{1,2}})?') "
            f"THEN TRY_CAST(trim({col}) AS {typ}) END)")


def _enum(col: str, values: tuple[str, ...]) -> str:
    whens = " ".join(f"WHEN '{v.lower()}' THEN '{v}'" for v in values)
    return f"(CASE lower(trim({col})) {whens} END)"


_DELETE_TEMPLATE = """
WITH r AS (SELECT seq, {id} AS id FROM {batch} WHERE action = '{action}'),
k AS (SELECT r.*, id IN (SELECT id FROM {table}) AS known,
             {blocked} AS blocked FROM r),
f AS (SELECT id, min(seq) AS first_seq FROM k WHERE id IS NOT NULL AND known AND NOT blocked GROUP BY id)
SELECT seq, id,
       CASE WHEN id IS NULL THEN 'invalid' WHEN NOT known THEN 'not_found' WHEN blocked THEN 'blocked'
            WHEN seq = first_seq THEN 'applied' ELSE 'not_found' END AS status,
       CASE WHEN id IS NULL THEN ['{field}'] ELSE []::VARCHAR[] END AS errors
FROM k LEFT JOIN f USING (id)"""

DELETE_SALES_SQL = _DELETE_TEMPLATE.format(
    id=_id("sale_id"), batch="sale_requests", action="delete", table="sale_records", blocked="FALSE",
    field="sale_id")
DELETE_CUSTOMERS_SQL = _DELETE_TEMPLATE.format(
    id=_id("customer_id"), batch="customer_requests", action="delete", table="customers",
    blocked="COALESCE(id IN (SELECT customer_id FROM sale_records), FALSE)", field="customer_id")
DELETE_AGENTS_SQL = _DELETE_TEMPLATE.format(
    id=_id("agent_id"), batch="agent_requests", action="delete", table="sales_agents",
    blocked="COALESCE(id IN (SELECT sales_agent_id FROM sale_records), FALSE)", field="agent_id")

DEACTIVATE_PRODUCTS_SQL = f"""
WITH r AS (SELECT seq, {_id("product_id")} AS id FROM product_requests WHERE action = 'deactivate')
SELECT seq, id,
       CASE WHEN id IS NULL THEN 'invalid' WHEN id NOT IN (SELECT id FROM products) THEN 'not_found'
            ELSE 'applied' END AS status,
       CASE WHEN id IS NULL THEN ['product_id'] ELSE []::VARCHAR[] END AS errors
FROM r"""

RESEED_CITIES_SQL = """
SELECT id, province_id, name, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY province_id, lower(name) ORDER BY id) AS rn FROM cities)
WHERE rn = 1"""

EFFECTIVE_PERMISSIONS_SQL = """
WITH pages(page) AS (VALUES ('dashboard'), ('sales'), ('customers'), ('products'), ('reports'), ('agents')),
actions(action) AS (VALUES ('view'), ('add'), ('edit'), ('delete'))
SELECT u.id AS user_id, p.page, a.action,
  CASE u.access_level
    WHEN 'full' THEN TRUE
    WHEN 'view' THEN a.action = 'view'
    WHEN 'edit' THEN a.action IN ('view', 'add', 'edit')
    WHEN 'custom' THEN COALESCE(CASE WHEN json_valid(u.permissions) THEN
        CAST(json_extract(u.permissions, '$.' || p.page || '.' || a.action) AS VARCHAR) = 'true' END, FALSE)
    ELSE FALSE END AS allowed
FROM users u CROSS JOIN pages p CROSS JOIN actions a"""

_SALE_FORM = f"""
  SELECT seq,
         {_id("customer_id")} AS customer_id, {_id("product_id")} AS product_id,
         {_num("quantity", "DECIMAL(10,2)")} AS quantity, {_num("price_per_unit", "DECIMAL(10,2)")} AS price,
         {_num("tax_rate", "DECIMAL(5,2)")} AS rate_in, nullif(trim(tax_rate), '') IS NOT NULL AS rate_given,
         {_enum("payment_type", ("cash", "bank_transfer", "credit", "cheque"))} AS payment_type,
         {_enum("payment_status", ("paid", "pending", "partial"))} AS payment_status,
         {_enum("sales_channel", ("referral", "phone", "website", "whatsapp", "in_person", "existing_customer"))}
           AS sales_channel,
         {_id("sales_agent_id")} AS sales_agent_id
  FROM sale_requests WHERE action = 'add'"""

RECORD_SALES_SQL = f"""
WITH f AS ({_SALE_FORM}),
e AS (
  SELECT f.*, list_sort(list_filter([
      CASE WHEN customer_id IS NULL OR customer_id NOT IN (SELECT id FROM customers) THEN 'customer_id' END,
      CASE WHEN product_id IS NULL OR product_id NOT IN (SELECT id FROM products) THEN 'product_id' END,
      CASE WHEN quantity IS NULL OR quantity = 0 THEN 'quantity' END,
      CASE WHEN price IS NULL OR price = 0 THEN 'price_per_unit' END,
      CASE WHEN rate_given AND rate_in IS NULL THEN 'tax_rate' END,
      CASE WHEN payment_type IS NULL THEN 'payment_type' END,
      CASE WHEN payment_status IS NULL THEN 'payment_status' END,
      CASE WHEN sales_channel IS NULL THEN 'sales_channel' END,
      CASE WHEN sales_agent_id IS NULL OR sales_agent_id NOT IN (SELECT id FROM sales_agents)
           THEN 'sales_agent_id' END], lambda x: x IS NOT NULL)) AS errors,
      CAST(quantity AS DECIMAL(38,4)) * price AS sub_exact,
      CAST(quantity AS DECIMAL(38,4)) * price * COALESCE(rate_in, 0) * 0.01 AS tax_exact
  FROM f)
SELECT seq, CASE WHEN len(errors) = 0 THEN 'applied' ELSE 'invalid' END AS status, errors,
       CASE WHEN len(errors) = 0 THEN (SELECT max(id) FROM sale_records) + seq END AS id,
       CASE WHEN len(errors) = 0 THEN CAST(ROUND(sub_exact, 2) AS DECIMAL(12,2)) END AS subtotal,
       CASE WHEN len(errors) = 0 THEN CAST(ROUND(tax_exact, 2) AS DECIMAL(12,2)) END AS tax_amount,
       CASE WHEN len(errors) = 0 THEN CAST(ROUND(sub_exact + tax_exact, 2) AS DECIMAL(12,2)) END AS total_price
FROM e"""

_BATCH_TS = "TIMESTAMPTZ '2025-01-08 00:00:00+00'"
_FLAG = ("(CASE lower(trim({c})) WHEN 'true' THEN TRUE WHEN '1' THEN TRUE "
         "WHEN 'false' THEN FALSE WHEN '0' THEN FALSE END)")


def _given(col: str) -> str:
    return f"(nullif(trim({col}), '') IS NOT NULL)"


def _errors(*cases: str) -> str:
    return "list_sort(list_filter([" + ", ".join(cases) + "], lambda x: x IS NOT NULL))"


SET_PAYMENT_STATUS_SQL = f"""
WITH sales AS (SELECT DISTINCT * EXCLUDE (extracted_at) FROM sale_records),
r AS (SELECT seq, {_id("sale_id")} AS id, {_enum("payment_status", ("paid", "pending", "partial"))} AS st
      FROM sale_requests WHERE action = 'status'),
w AS (SELECT id, arg_max(st, seq) AS st FROM r
      WHERE id IS NOT NULL AND st IS NOT NULL AND id IN (SELECT id FROM sales) GROUP BY id)
SELECT s.id, s.payment_status AS previous_status, w.st AS payment_status, {_BATCH_TS} AS updated_at
FROM w JOIN sales s USING (id)"""

REPRICE_PRODUCTS_SQL = f"""
WITH r AS (SELECT seq, {_id("product_id")} AS id, {_num("price_per_unit", "DECIMAL(10,2)")} AS p
           FROM product_requests WHERE action = 'reprice'),
w AS (SELECT id, arg_max(p, seq) AS p FROM r
      WHERE id IS NOT NULL AND p >= 0.01 AND id IN (SELECT id FROM products) GROUP BY id)
SELECT w.id, pr.price_per_unit AS old_price, w.p AS new_price, {_BATCH_TS} AS updated_at
FROM w JOIN products pr USING (id)"""

ASSIGN_AGENTS_SQL = f"""
WITH r AS (SELECT seq, {_id("user_id")} AS uid, {_enum("agent_type", ("B2B", "B2C", "Both"))} AS agent_type
           FROM agent_requests WHERE action = 'assign'),
e AS (SELECT r.*, {_errors("CASE WHEN uid IS NULL OR uid NOT IN (SELECT id FROM users) THEN 'user_id' END",
                           "CASE WHEN agent_type IS NULL THEN 'agent_type' END")} AS errors FROM r),
f AS (SELECT uid, min(seq) AS first_seq FROM e
      WHERE len(errors) = 0 AND uid NOT IN (SELECT user_id FROM sales_agents WHERE user_id IS NOT NULL)
      GROUP BY uid)
SELECT seq,
       CASE WHEN len(errors) = 0 AND seq = first_seq THEN (SELECT max(id) FROM sales_agents) + seq END AS id,
       CASE WHEN len(errors) > 0 THEN 'invalid' WHEN seq = first_seq THEN 'applied' ELSE 'conflict' END AS status,
       errors
FROM e LEFT JOIN f USING (uid)"""

ADD_PRODUCTS_SQL = f"""
WITH r AS (
  SELECT seq, nullif(trim(name), '') AS name, {_enum("unit", ("kg", "bag"))} AS unit,
         {_num("weight_per_unit", "DECIMAL(8,2)")} AS w, {_num("price_per_unit", "DECIMAL(10,2)")} AS p,
         {_enum("target_customer", ("B2B", "B2C", "Both"))} AS tc, {_given("target_customer")} AS tc_given,
         {_FLAG.format(c="is_active")} AS act, {_given("is_active")} AS act_given
  FROM product_requests WHERE action = 'add'),
e AS (SELECT seq, {_errors("CASE WHEN name IS NULL THEN 'name' END", "CASE WHEN unit IS NULL THEN 'unit' END",
                           "CASE WHEN w IS NULL OR w < 0.01 THEN 'weight_per_unit' END",
                           "CASE WHEN p IS NULL OR p < 0.01 THEN 'price_per_unit' END",
                           "CASE WHEN tc_given AND tc IS NULL THEN 'target_customer' END",
                           "CASE WHEN act_given AND act IS NULL THEN 'is_active' END")} AS errors FROM r)
SELECT seq, CASE WHEN len(errors) = 0 THEN (SELECT max(id) FROM products) + seq END AS id,
       CASE WHEN len(errors) = 0 THEN 'applied' ELSE 'invalid' END AS status, errors
FROM e"""

AMEND_SALES_SQL = f"""
WITH sales AS (SELECT DISTINCT * EXCLUDE (extracted_at) FROM sale_records),
f AS ({_SALE_FORM.replace("action = 'add'", "action = 'amend'").replace(
    "SELECT seq,", "SELECT seq, " + _id("sale_id") + " AS sale_id, nullif(trim(notes), '') AS notes,", 1)}),
e AS (
  SELECT f.*, COALESCE(rate_in, 0) AS rate, {_errors(
      "CASE WHEN sale_id IS NULL THEN 'sale_id' END",
      "CASE WHEN customer_id IS NULL OR customer_id NOT IN (SELECT id FROM customers) THEN 'customer_id' END",
      "CASE WHEN product_id IS NULL OR product_id NOT IN (SELECT id FROM products) THEN 'product_id' END",
      "CASE WHEN quantity IS NULL OR quantity = 0 THEN 'quantity' END",
      "CASE WHEN price IS NULL OR price = 0 THEN 'price_per_unit' END",
      "CASE WHEN rate_given AND rate_in IS NULL THEN 'tax_rate' END",
      "CASE WHEN payment_type IS NULL THEN 'payment_type' END",
      "CASE WHEN payment_status IS NULL THEN 'payment_status' END",
      "CASE WHEN sales_channel IS NULL THEN 'sales_channel' END",
      "CASE WHEN sales_agent_id IS NULL OR sales_agent_id NOT IN (SELECT id FROM sales_agents) "
      "THEN 'sales_agent_id' END")} AS errors
  FROM f),
w AS (SELECT sale_id AS id, arg_max(e, seq) AS e FROM e
      WHERE len(errors) = 0 AND sale_id IN (SELECT id FROM sales) GROUP BY sale_id)
SELECT w.id, (w.e).customer_id, (w.e).product_id, (w.e).quantity, (w.e).price AS price_per_unit,
       CAST(ROUND(CAST((w.e).quantity AS DECIMAL(38,4)) * (w.e).price, 2) AS DECIMAL(12,2)) AS subtotal,
       CAST((w.e).rate AS DECIMAL(5,2)) AS tax_rate,
       CAST(ROUND(CAST((w.e).quantity AS DECIMAL(38,4)) * (w.e).price * (w.e).rate * 0.01, 2) AS DECIMAL(12,2))
         AS tax_amount,
       CAST(ROUND(CAST((w.e).quantity AS DECIMAL(38,4)) * (w.e).price
                  + CAST((w.e).quantity AS DECIMAL(38,4)) * (w.e).price * (w.e).rate * 0.01, 2) AS DECIMAL(12,2))
         AS total_price,
       (w.e).payment_type, (w.e).payment_status, (w.e).sales_channel, (w.e).sales_agent_id, (w.e).notes,
       s.created_at, {_BATCH_TS} AS updated_at
FROM w JOIN sales s USING (id)"""

def _customer_forms(action: str) -> str:
    """Typed customer form fields with their location lookups (CTEs r and j)."""
    return f"""
WITH r AS (
  SELECT seq, {_id("customer_id")} AS target, nullif(trim(full_name), '') AS full_name,
         {_enum("customer_type", ("B2B", "B2C"))} AS ctype,
         nullif(trim(business_name), '') AS business_name, nullif(trim(contact), '') AS contact,
         nullif(trim(whatsapp), '') AS whatsapp, nullif(trim(email), '') AS email,
         nullif(trim(address), '') AS address,
         {_id("province_id")} AS province_id, {_id("city_id")} AS city_id, {_id("town_id")} AS town_id
  FROM customer_requests WHERE action = '{action}'),
j AS (SELECT r.*, r.province_id IN (SELECT id FROM provinces) AS province_known,
             ci.province_id AS city_province, tw.city_id AS town_city
      FROM r LEFT JOIN cities ci ON ci.id = r.city_id LEFT JOIN towns tw ON tw.id = r.town_id)"""


_CUSTOMER_ERRORS = _errors(
    "CASE WHEN ctype IS NULL THEN 'customer_type' END",
    "CASE WHEN full_name IS NULL OR length(full_name) > 150 THEN 'full_name' END",
    "CASE WHEN contact IS NULL OR length(contact) > 20 THEN 'contact' END",
    "CASE WHEN province_id IS NULL OR NOT COALESCE(province_known, FALSE) THEN 'province_id' END",
    "CASE WHEN city_id IS NULL OR city_province IS NULL OR COALESCE(city_province <> province_id, FALSE) "
    "THEN 'city_id' END",
    "CASE WHEN town_id IS NULL OR town_city IS NULL OR COALESCE(town_city <> city_id, FALSE) "
    "THEN 'town_id' END",
    "CASE WHEN (ctype = 'B2B' AND business_name IS NULL) "
    "OR length(business_name) > 100 THEN 'business_name' END",
    "CASE WHEN length(whatsapp) > 20 THEN 'whatsapp' END",
    "CASE WHEN length(email) > 100 THEN 'email' END")

ADD_CUSTOMERS_SQL = _customer_forms("add") + f""",
e AS (SELECT seq, {_CUSTOMER_ERRORS} AS errors FROM j)
SELECT seq, CASE WHEN len(errors) = 0 THEN (SELECT max(id) FROM customers) + seq END AS id,
       CASE WHEN len(errors) = 0 THEN 'applied' ELSE 'invalid' END AS status, errors
FROM e"""

UPDATE_PRODUCTS_SQL = f"""
WITH r AS (
  SELECT seq, {_id("product_id")} AS id, nullif(trim(name), '') AS name, nullif(trim(category), '') AS category,
         {_enum("target_customer", ("B2B", "B2C", "Both"))} AS tc, {_given("target_customer")} AS tc_given,
         {_enum("unit", ("kg", "bag"))} AS unit, {_given("unit")} AS unit_given,
         {_num("weight_per_unit", "DECIMAL(8,2)")} AS w, {_given("weight_per_unit")} AS w_given,
         {_num("price_per_unit", "DECIMAL(10,2)")} AS p,
         {_FLAG.format(c="is_active")} AS act, {_given("is_active")} AS act_given,
         nullif(trim(product_type), '') AS product_type
  FROM product_requests WHERE action = 'update'),
v AS (SELECT * FROM r
      WHERE id IS NOT NULL AND name IS NOT NULL AND p IS NOT NULL AND NOT (w_given AND w IS NULL)
        AND NOT (tc_given AND tc IS NULL) AND NOT (unit_given AND unit IS NULL) AND NOT (act_given AND act IS NULL)
        AND id IN (SELECT id FROM products)),
w AS (SELECT id, arg_max(v, seq) AS v FROM v GROUP BY id)
SELECT w.id, (w.v).name, (w.v).category, (w.v).tc AS target_customer, (w.v).unit, (w.v).w AS weight_per_unit,
       (w.v).p AS price_per_unit, COALESCE((w.v).act, FALSE) AS is_active, (w.v).product_type, pr.created_at,
       {_BATCH_TS} AS updated_at
FROM w JOIN products pr USING (id)"""

UPDATE_CUSTOMERS_SQL = _customer_forms("update") + f""",
e AS (SELECT j.*, list_sort(list_filter(
        list_concat({_CUSTOMER_ERRORS}, [CASE WHEN target IS NULL THEN 'customer_id' END]),
        lambda x: x IS NOT NULL)) AS errors FROM j),
w AS (SELECT target AS id, arg_max(e, seq) AS e FROM e
      WHERE len(errors) = 0 AND target IN (SELECT id FROM customers) GROUP BY target)
SELECT w.id, (w.e).full_name, (w.e).ctype AS customer_type,
       CASE WHEN (w.e).ctype = 'B2C' THEN NULL ELSE (w.e).business_name END AS business_name,
       (w.e).contact, (w.e).whatsapp, (w.e).email, (w.e).address, (w.e).province_id, (w.e).city_id, (w.e).town_id,
       c.created_at, {_BATCH_TS} AS updated_at
FROM w JOIN customers c USING (id)"""

PATCH_AGENTS_SQL = f"""
WITH r AS (
  SELECT seq, {_id("agent_id")} AS id, {_enum("agent_type", ("B2B", "B2C", "Both"))} AS atype,
         {_given("agent_type")} AS atype_given, {_num("commission_rate", "DECIMAL(5,2)")} AS cr,
         {_given("commission_rate")} AS cr_given, {_FLAG.format(c="is_active")} AS act,
         {_given("is_active")} AS act_given
  FROM agent_requests WHERE action = 'patch'),
v AS (SELECT * FROM r
      WHERE id IS NOT NULL AND NOT (atype_given AND atype IS NULL) AND NOT (cr_given AND cr IS NULL)
        AND NOT (act_given AND act IS NULL) AND id IN (SELECT id FROM sales_agents)),
w AS (SELECT id, arg_max(atype, seq) FILTER (WHERE atype_given) AS atype,
             arg_max(cr, seq) FILTER (WHERE cr_given) AS cr,
             arg_max(act, seq) FILTER (WHERE act_given) AS act
      FROM v GROUP BY id)
SELECT a.id, a.user_id, COALESCE(w.atype, a.agent_type) AS agent_type,
       COALESCE(w.cr, a.commission_rate) AS commission_rate, COALESCE(w.act, a.is_active) AS is_active,
       {_BATCH_TS} AS updated_at
FROM w JOIN sales_agents a USING (id)"""

_PERMISSION_JSON = "'{' || " + " || ',' || ".join(
    f"""'"{page}":{{' || """ + " || ',' || ".join(
        f"""'"{action}":' || CAST(COALESCE(list_contains(granted, '{page}_{action}'), FALSE) AS VARCHAR)"""
        for action in ("view", "add", "edit", "delete")) + " || '}'"
    for page in ("dashboard", "sales", "customers", "products", "reports", "agents")) + " || '}'"

ONBOARD_AGENTS_SQL = f"""
WITH r AS (
  SELECT seq, nullif(trim(name), '') AS name, nullif(trim(email), '') AS email, nullif(trim(phone), '') AS phone,
         {_enum("access_level", ("full", "view", "edit", "custom"))} AS lvl,
         {_enum("agent_type", ("B2B", "B2C", "Both"))} AS atype, lower(trim(email)) AS ekey, granted
  FROM agent_requests WHERE action = 'onboard'),
e AS (SELECT r.*, {_errors("CASE WHEN name IS NULL THEN 'name' END", "CASE WHEN email IS NULL THEN 'email' END",
                           "CASE WHEN phone IS NULL THEN 'phone' END",
                           "CASE WHEN lvl IS NULL THEN 'access_level' END",
                           "CASE WHEN atype IS NULL THEN 'agent_type' END")} AS errors FROM r),
f AS (SELECT ekey, min(seq) AS first_seq FROM e
      WHERE len(errors) = 0 AND ekey NOT IN (SELECT lower(trim(email)) FROM users WHERE email IS NOT NULL)
      GROUP BY ekey),
o AS (SELECT e.*, len(errors) = 0 AND seq IS NOT DISTINCT FROM first_seq AS wins FROM e LEFT JOIN f USING (ekey))
SELECT seq, CASE WHEN wins THEN (SELECT max(id) FROM sales_agents) + seq END AS id,
       CASE WHEN len(errors) > 0 THEN 'invalid' WHEN wins THEN 'applied' ELSE 'conflict' END AS status, errors,
       CASE WHEN wins THEN (SELECT max(id) FROM users) + seq END AS user_id,
       CASE WHEN wins THEN (SELECT max(id) FROM sales_agents) + seq END AS agent_id,
       CASE WHEN lvl = 'custom' THEN {_PERMISSION_JSON} END AS permissions
FROM o"""

_PROBLEM_ID = """CASE WHEN nullif(trim({c}), '') IS NULL THEN 'missing' WHEN {parsed} IS NULL THEN 'unparseable'
         WHEN {parsed} NOT IN (SELECT id FROM {table}) THEN 'unknown' END"""
_PROBLEM_NUM = """CASE WHEN nullif(trim({c}), '') IS NULL THEN 'missing' WHEN {parsed} IS NULL THEN 'unparseable'
         WHEN {parsed} = 0 THEN 'zero' END"""
_PROBLEM_ENUM = """CASE WHEN nullif(trim({c}), '') IS NULL THEN 'missing' WHEN {parsed} IS NULL THEN 'domain' END"""

VALIDATE_SALE_REQUESTS_SQL = """
WITH r AS (SELECT * FROM sale_requests WHERE action = 'add'),
p AS (
  SELECT seq, unnest([""" + ", ".join(
    [f"{{'field': '{c}', 'problem': " + _PROBLEM_ID.format(c=c, parsed=_id(c), table=tb) + "}"
     for c, tb in (("customer_id", "customers"), ("product_id", "products"), ("sales_agent_id", "sales_agents"))]
    + [f"{{'field': '{c}', 'problem': " + _PROBLEM_NUM.format(c=c, parsed=_num(c, "DECIMAL(10,2)")) + "}"
       for c in ("quantity", "price_per_unit")]
    + [f"{{'field': '{c}', 'problem': " + _PROBLEM_ENUM.format(c=c, parsed=_enum(c, dom)) + "}"
       for c, dom in (("payment_type", ("cash", "bank_transfer", "credit", "cheque")),
                      ("payment_status", ("paid", "pending", "partial")),
                      ("sales_channel", ("referral", "phone", "website", "whatsapp", "in_person",
                                         "existing_customer")))]
    + ["{'field': 'tax_rate', 'problem': CASE WHEN nullif(trim(tax_rate), '') IS NOT NULL AND "
       + _num("tax_rate", "DECIMAL(5,2)") + " IS NULL THEN 'unparseable' END}"]) + """]) AS c
  FROM r)
SELECT seq, c.field AS field, c.problem AS problem FROM p WHERE c.problem IS NOT NULL"""
