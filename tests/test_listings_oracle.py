"""Listing jobs against equivalent DuckDB SQL at sf0.01."""

from __future__ import annotations

import unicodedata
from pathlib import Path
from urllib.parse import urlparse
from urllib.request import url2pathname

import pytest

from millstone.plans import listings as li
from millstone.sources import sinks
from tests.compare import assert_same, duck, duck_rows, spark_rows

CASES = [
    (li.sales_ledger, li.SALES_LEDGER_SQL, True),
    (li.sales_ledger_geo, li.SALES_LEDGER_GEO_SQL, True),
    (li.customer_directory, li.CUSTOMER_DIRECTORY_SQL, True),
    (li.customers_by_type, li.CUSTOMERS_BY_TYPE_SQL, True),
    (li.customer_history, li.CUSTOMER_HISTORY_SQL, True),
    (li.customer_summary, li.CUSTOMER_SUMMARY_SQL, False),
    (li.agent_roster, li.AGENT_ROSTER_SQL, False),
    (li.products_for_segment, li.PRODUCTS_FOR_SEGMENT_SQL, False),
    (li.products_by_target, li.PRODUCTS_BY_TARGET_SQL, False),
    (li.lookup_sales_by_id, li.LOOKUP_SALES_BY_ID_SQL, False),
    (li.cities_of, li.CITIES_OF_SQL, False),
    (li.towns_of, li.TOWNS_OF_SQL, False),
    (li.user_directory, li.USER_DIRECTORY_SQL, False),
    (li.users_by_email, li.USERS_BY_EMAIL_SQL, False),
    (li.province_list, li.PROVINCE_LIST_SQL, False),
    (li.lookup_products_by_id, li.LOOKUP_PRODUCTS_BY_ID_SQL, False),
    (li.lookup_customers_by_id, li.LOOKUP_CUSTOMERS_BY_ID_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small_dir, job, sql, ordered):
    got = spark_rows(job(spark, small_dir))
    want = duck_rows(duck(small_dir), sql)
    assert_same(got, want, ordered)


def _fold(text: str) -> str:
    stripped = "".join(ch for ch in unicodedata.normalize("NFD", text) if not unicodedata.combining(ch))
    return stripped.casefold()


@pytest.mark.parametrize("job", [li.province_list, li.user_directory, li.agent_roster, li.cities_of],
                         ids=lambda j: j.__name__)
def test_by_name_ignores_case_and_accents(spark, small_dir, job):
    rows = job(spark, small_dir).collect()
    keys = [(_fold(r["name"]), r["id"]) for r in rows]
    letters = [(k, i) for k, i in keys if k.replace(" ", "").isalpha()]
    assert letters == sorted(letters)


def test_profiles_round_trip(spark, small_dir):
    got = li.customer_profiles(spark, small_dir)
    rows = {r["id"]: r for r in got.collect()}
    con = duck(small_dir)
    assert len(rows) == con.execute("SELECT COUNT(*) FROM customers").fetchone()[0]
    summary = {r[0]: r[1:] for r in duck_rows(con, li.CUSTOMER_SUMMARY_SQL)}
    history = {}
    for row in duck_rows(con, li.CUSTOMER_HISTORY_SQL):
        history.setdefault(row[0], []).append(row[1])
    for cid, row in rows.items():
        assert (row["total_orders"], row["total_spent"], row["pending_amount"]) == summary[cid]
        assert [h["id"] for h in row["history"]] == history.get(cid, [])


def test_profiles_are_read_from_less_than_their_text(spark, small_dir):
    got = li.customer_profiles(spark, small_dir)
    files = [Path(url2pathname(urlparse(f).path)) for f in got.inputFiles()]
    written = files[0].parents[1] / "profiles"
    text = sum(f.stat().st_size for f in written.glob("*.json"))
    assert 0 < sum(f.stat().st_size for f in files) < text / 3
    records = sinks.read_json(spark, str(written), got.schema)
    assert sorted(records.collect(), key=lambda r: r["id"]) == sorted(got.collect(), key=lambda r: r["id"])
