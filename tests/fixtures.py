"""A small sales model made up for the tests.

Seven sales by one agent, sale n at noon UTC on November n, 2023: a return, a missing
tax rate, a half-cent amount, and customers without a province or without sales.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

from millstone.schema import SCHEMAS

T0 = dt.datetime(2023, 11, 1, tzinfo=dt.timezone.utc)


def _ts(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2023, 11, day, hour, tzinfo=dt.timezone.utc)


PROVINCES = [(1, "Altmark", T0), (2, "Corva", T0), (3, "Isle of Fenn", T0)]
CITIES = [(i, i // 10, f"City {i}", T0) for i in (11, 12, 21, 22, 31)]
TOWNS = [(i, i // 10, f"Town {i}", T0) for i in (111, 121, 122, 211, 221, 311)]
# The agent's user id differs from the agent id on purpose.
USERS = [
    (5, "Office", "office@example.test", "admin", None, "full", None, T0, T0),
    (9, "Field Agent", "Field.Agent@Example.test", "agent", "0700", "custom",
     '{"sales": {"view": true, "add": "true"}, "reports": {"view": false}}', T0, T0),
]
AGENTS = [(3, 9, "Both", D("1.75"), True, T0, T0)]
PRODUCTS = [
    (1, "Rye meal", "Packs", "Both", "bag", D("10"), D("12.40"), True, None, T0, T0),
    (2, "Spelt flour", "Packs", "B2C", "bag", D("5"), D("9.95"), True, None, T0, T0),
    (3, "Semolina", "Bulk", "B2B", "kg", D("1"), D("1.85"), True, None, T0, T0),
    (4, "Bran", "Bulk", "Both", "kg", D("1"), D("0.65"), True, None, T0, T0),
    (6, "Wheat pallet", "Pallets", "B2B", "bag", D("640"), D("410.00"), True, None, T0, T0),
    (7, "Oat flakes", "Packs", "B2C", "kg", D("1"), D("3.35"), True, None, T0, T0),
]
CUSTOMERS = [
    (1, "Bakery Buyer", "B2B", "Corner Bakery", "0711", None, None, None, 2, 21, 211, T0, T0),
    (2, "Home Baker", "B2C", None, "0712", None, None, None, 1, 12, 122, T0, T0),
    (3, "Farm Buyer", "B2B", "Hill Farm", "0713", None, None, None, None, None, None, T0, T0),
    (5, "Island Cook", "B2C", None, "0715", None, None, None, 3, 31, 311, T0, T0),
    (8, "Quiet Trader", "B2B", "Quiet Trade", "0718", None, None, None, 1, 11, 111, T0, T0),
]
# (sale, customer, product, quantity, price, subtotal, rate, tax, total, payment, status, channel)
SALES = [
    (1, 2, 2, "3", "9.95", "29.85", "7.5", "2.24", "32.09", "cash", "paid", "website"),
    (2, 1, 6, "12", "398", "4776", "5", "238.80", "5014.80", "credit", "pending", "referral"),
    (3, 5, 7, "2.5", "3.35", "8.38", "0", "0", "8.38", "cash", "paid", "phone"),
    (4, 1, 6, "-2", "398", "-796", "5", "-39.80", "-835.80", "credit", "paid", "referral"),
    (5, 3, 3, "140", "1.80", "252", None, None, "252", "bank_transfer", "partial", "whatsapp"),
    (6, 2, 1, "1", "12.40", "12.40", "7.5", "0.93", "13.33", "cash", "pending", "in_person"),
    (7, 3, 4, "60", "0.65", "39", "5", "1.95", "40.95", "cheque", "paid", "phone"),
]


def sale_rows(extra: list[tuple] | None = None, copies: tuple[int, ...] = ()) -> list[tuple]:
    """Sale-record rows; ``copies`` lists sale ids delivered a second time."""
    rows = []
    for s in SALES + (extra or []):
        sid, cust, prod, q, p, sub, rate, tax, total, pay, status, channel = s
        created = _ts(sid, 12) if sid <= 31 else _ts(1, 12)
        rows.append((sid, cust, prod, D(q), D(p), D(sub), D(rate) if rate is not None else None,
                     D(tax) if tax is not None else None, D(total), pay, status, channel, 3, None,
                     created, created, created + dt.timedelta(hours=2)))
    for sid in copies:
        rows.append(next(r for r in rows if r[0] == sid))
    return rows


def write_model(spark, folder: str, sales: list[tuple] | None = None, **overrides) -> str:
    """Write the fixture tables as ``<name>.parquet`` under ``folder``."""
    tables = {
        "provinces": PROVINCES, "cities": CITIES, "towns": TOWNS, "users": USERS, "sales_agents": AGENTS,
        "products": PRODUCTS, "customers": CUSTOMERS, "sale_records": sales if sales is not None else sale_rows(),
        "sale_requests": [], "customer_requests": [], "product_requests": [], "agent_requests": [],
    }
    tables.update(overrides)
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
