"""Data-quality jobs against equivalent DuckDB SQL at sf0.01 and on the odd tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from millstone.operators.quality import check_unique
from millstone.plans import quality as q
from millstone.sources.tables import Tables
from tests import fixtures
from tests.compare import assert_same, duck, duck_rows, spark_rows

CASES = [
    (q.check_columns, q.CHECK_COLUMNS_SQL),
    (q.check_unique, q.CHECK_UNIQUE_SQL),
    (q.check_foreign_keys, q.CHECK_FOREIGN_KEYS_SQL),
    (q.check_location_hierarchy, q.CHECK_LOCATION_HIERARCHY_SQL),
    (q.sale_amount_audit, q.SALE_AMOUNT_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    got = spark_rows(job(spark, data_dir))
    want = duck_rows(duck(data_dir), sql)
    assert_same(got, want)


def test_sales_that_differ_in_any_column_share_an_id(spark):
    rows = fixtures.sale_rows(copies=(1, 2, 5, 5))
    # Sale 5 has no tax rate and no tax; a null that moves to another column is a difference too.
    rows += [(*rows[2][:13], "changed", *rows[2][14:]), (*rows[4][:6], rows[0][6], *rows[4][7:])]
    folder = fixtures.write_model(spark, tempfile.mkdtemp(prefix="copies-") + "/data", rows)
    found = check_unique(Tables(spark, folder)).where("table_name = 'sale_records'").collect()
    assert sorted((r.key_value, r.copies) for r in found) == [("3", 2), ("5", 2)]
