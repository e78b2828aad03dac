"""Standard report parameters for the shipped sales extract (sales from 2022
through 2024): the reporting day and the report periods."""

from __future__ import annotations

import datetime as dt

from millstone.operators.filters import SalesFilter

AS_OF = dt.date(2024, 12, 15)
FIRST_HALF_2024 = SalesFilter(start_date=dt.date(2024, 1, 1), end_date=dt.date(2024, 6, 30))
SECOND_HALF_2024 = SalesFilter(start_date=dt.date(2024, 7, 1), end_date=dt.date(2024, 12, 31))
B2B_PHONE = SalesFilter(sales_channel="phone", customer_type="B2B")
# Change batches are applied as of this instant (UTC).
BATCH_TIME = dt.datetime(2025, 1, 8, tzinfo=dt.timezone.utc)
