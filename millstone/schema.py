"""Declared schemas and value domains of the sales model.

Tables are always read with these schemas, never inferred.  Parquet stores no
keys, domains or lengths, so those rules are checked by
:mod:`millstone.operators.quality` instead.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
STR = T.StringType()
TS = T.TimestampType()
BOOL = T.BooleanType()
MONEY = T.DecimalType(12, 2)
QTY = T.DecimalType(10, 2)
UNIT_PRICE = T.DecimalType(10, 2)
RATE = T.DecimalType(5, 2)
WEIGHT = T.DecimalType(8, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PROVINCES = _struct(("id", LONG), ("name", STR), ("created_at", TS))
CITIES = _struct(("id", LONG), ("province_id", LONG), ("name", STR), ("created_at", TS))
TOWNS = _struct(("id", LONG), ("city_id", LONG), ("name", STR), ("created_at", TS))
USERS = _struct(
    ("id", LONG), ("name", STR), ("email", STR), ("role", STR), ("phone", STR),
    ("access_level", STR), ("permissions", STR), ("created_at", TS), ("updated_at", TS),
)
SALES_AGENTS = _struct(
    ("id", LONG), ("user_id", LONG), ("agent_type", STR), ("commission_rate", RATE),
    ("is_active", BOOL), ("created_at", TS), ("updated_at", TS),
)
PRODUCTS = _struct(
    ("id", LONG), ("name", STR), ("category", STR), ("target_customer", STR), ("unit", STR),
    ("weight_per_unit", WEIGHT), ("price_per_unit", UNIT_PRICE), ("is_active", BOOL),
    ("product_type", STR), ("created_at", TS), ("updated_at", TS),
)
CUSTOMERS = _struct(
    ("id", LONG), ("full_name", STR), ("customer_type", STR), ("business_name", STR),
    ("contact", STR), ("whatsapp", STR), ("email", STR), ("address", STR),
    ("province_id", LONG), ("city_id", LONG), ("town_id", LONG),
    ("created_at", TS), ("updated_at", TS),
)
# The sales table of the operational database.
SALES = _struct(
    ("id", LONG), ("customer_id", LONG), ("product_id", LONG), ("quantity", QTY),
    ("price_per_unit", UNIT_PRICE), ("subtotal", MONEY), ("tax_rate", RATE),
    ("tax_amount", MONEY), ("total_price", MONEY), ("payment_type", STR),
    ("payment_status", STR), ("sales_channel", STR), ("sales_agent_id", LONG),
    ("notes", STR), ("created_at", TS), ("updated_at", TS),
)
# The extract of that table: every pull adds the time the row was pulled.
SALE_RECORDS = T.StructType(SALES.fields + [T.StructField("extracted_at", TS, True)])

_REQUEST_HEAD = (("seq", LONG), ("submitted_at", TS), ("action", STR))
SALE_REQUESTS = _struct(
    *_REQUEST_HEAD, ("sale_id", STR), ("customer_id", STR), ("product_id", STR),
    ("quantity", STR), ("price_per_unit", STR), ("tax_rate", STR), ("payment_type", STR),
    ("payment_status", STR), ("sales_channel", STR), ("sales_agent_id", STR), ("notes", STR),
)
CUSTOMER_REQUESTS = _struct(
    *_REQUEST_HEAD, ("customer_id", STR), ("full_name", STR), ("customer_type", STR),
    ("business_name", STR), ("contact", STR), ("whatsapp", STR), ("email", STR),
    ("address", STR), ("province_id", STR), ("city_id", STR), ("town_id", STR),
)
PRODUCT_REQUESTS = _struct(
    *_REQUEST_HEAD, ("product_id", STR), ("name", STR), ("category", STR),
    ("target_customer", STR), ("unit", STR), ("weight_per_unit", STR),
    ("price_per_unit", STR), ("is_active", STR), ("product_type", STR),
)
AGENT_REQUESTS = _struct(
    *_REQUEST_HEAD, ("agent_id", STR), ("user_id", STR), ("name", STR), ("email", STR),
    ("phone", STR), ("access_level", STR), ("agent_type", STR), ("commission_rate", STR),
    ("is_active", STR), ("granted", T.ArrayType(STR)),
)

SCHEMAS: dict[str, T.StructType] = {
    "provinces": PROVINCES,
    "cities": CITIES,
    "towns": TOWNS,
    "users": USERS,
    "sales_agents": SALES_AGENTS,
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "sale_records": SALE_RECORDS,
    "sales": SALES,
    "sale_requests": SALE_REQUESTS,
    "customer_requests": CUSTOMER_REQUESTS,
    "product_requests": PRODUCT_REQUESTS,
    "agent_requests": AGENT_REQUESTS,
}

REFERENCE_TABLES = ("provinces", "cities", "towns", "users", "sales_agents", "products", "customers")
REQUEST_TABLES = ("sale_requests", "customer_requests", "product_requests", "agent_requests")

# Enumerated column domains, in their canonical spelling.
CUSTOMER_TYPES = ("B2B", "B2C")
TARGET_CUSTOMERS = ("B2B", "B2C", "Both")
AGENT_TYPES = ("B2B", "B2C", "Both")
UNITS = ("kg", "bag")
ROLES = ("admin", "agent", "accountant")
ACCESS_LEVELS = ("full", "view", "edit", "custom")
PAYMENT_TYPES = ("cash", "bank_transfer", "credit", "cheque")
PAYMENT_STATUSES = ("paid", "pending", "partial")
SALES_CHANNELS = ("referral", "phone", "website", "whatsapp", "in_person", "existing_customer")

# Permission grid of the back office: six pages times four actions.
PERMISSION_PAGES = ("dashboard", "sales", "customers", "products", "reports", "agents")
PERMISSION_ACTIONS = ("view", "add", "edit", "delete")

# Maximum text lengths, in characters, of the operational database columns.
TEXT_LIMITS = {
    "customers": {"full_name": 150, "business_name": 100, "contact": 20, "whatsapp": 20, "email": 100},
    "products": {"name": 100, "category": 50},
    "users": {"name": 100, "email": 100},
}
