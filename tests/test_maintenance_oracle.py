"""Maintenance jobs against DuckDB SQL written independently from their rules."""

from __future__ import annotations

import os

import pytest

from millstone.plans import maintenance as m
from tests.compare import assert_same, duck, duck_rows, spark_rows

CASES = [
    (m.record_sales, m.RECORD_SALES_SQL), (m.amend_sales, m.AMEND_SALES_SQL),
    (m.set_payment_status, m.SET_PAYMENT_STATUS_SQL), (m.delete_sales, m.DELETE_SALES_SQL),
    (m.add_customers, m.ADD_CUSTOMERS_SQL), (m.delete_customers, m.DELETE_CUSTOMERS_SQL),
    (m.add_products, m.ADD_PRODUCTS_SQL), (m.reprice_products, m.REPRICE_PRODUCTS_SQL),
    (m.deactivate_products, m.DEACTIVATE_PRODUCTS_SQL), (m.assign_agents, m.ASSIGN_AGENTS_SQL),
    (m.delete_agents, m.DELETE_AGENTS_SQL), (m.reseed_cities, m.RESEED_CITIES_SQL),
    (m.effective_permissions, m.EFFECTIVE_PERMISSIONS_SQL),
    (m.update_products, m.UPDATE_PRODUCTS_SQL), (m.update_customers, m.UPDATE_CUSTOMERS_SQL),
    (m.patch_agents, m.PATCH_AGENTS_SQL), (m.onboard_agents, m.ONBOARD_AGENTS_SQL),
    (m.validate_sale_requests, m.VALIDATE_SALE_REQUESTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(spark_rows(job(spark, data_dir)), duck_rows(duck(data_dir), sql))
