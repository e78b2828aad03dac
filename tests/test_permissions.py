"""Effective permissions per access level and stored map."""

from __future__ import annotations

import datetime as dt

from millstone.functions.permissions import effective_permissions
from millstone.schema import USERS

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_levels_and_custom_maps(spark):
    # Made-up accounts covering each level and broken permission texts.
    users = spark.createDataFrame([
        (1, "a", "a@x.test", "admin", None, "full", None, T0, T0),
        (2, "b", "b@x.test", "agent", None, "view", None, T0, T0),
        (3, "c", "c@x.test", "agent", None, "edit", None, T0, T0),
        (4, "d", "d@x.test", "agent", None, "custom", '{"sales": {"view": true, "add": "true", "edit": 1}}', T0, T0),
        (5, "e", "e@x.test", "agent", None, "custom", '{"sales": {"view": true,', T0, T0),
        (6, "f", "f@x.test", "agent", None, "custom", "", T0, T0),
        (7, "g", "g@x.test", "agent", None, "Full", None, T0, T0),
        (8, "h", "h@x.test", "agent", None, None, '{"sales": {"view": true}}', T0, T0),
    ], USERS)
    rows = effective_permissions(users).collect()
    assert len(rows) == 8 * 24
    allowed = {}
    for r in rows:
        allowed.setdefault(r.user_id, set())
        if r.allowed:
            allowed[r.user_id].add(f"{r.page}_{r.action}")
    assert len(allowed[1]) == 24
    assert allowed[2] == {f"{p}_view" for p in ("dashboard", "sales", "customers", "products", "reports", "agents")}
    assert len(allowed[3]) == 18 and not any(a.endswith("_delete") for a in allowed[3])
    assert allowed[4] == {"sales_view"}      # only JSON true counts
    assert allowed[5] == allowed[6] == allowed[7] == allowed[8] == set()
