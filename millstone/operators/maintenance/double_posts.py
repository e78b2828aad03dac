"""New sales recorded again because their form was posted again within seconds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millstone.operators.maintenance.common import is_valid
from millstone.operators.maintenance.sales import EDITABLE, parse_sale_forms
from millstone.sources.tables import Tables

SECONDS = 10


def new_sales(t: Tables, batch: DataFrame) -> DataFrame:
    """The valid new-sale forms of ``batch``, with ``first_seq`` where a form repeats an earlier one.

    A form is a repeat if the last one that makes an equal sale was posted at most ``SECONDS``
    earlier.  ``first_seq`` is the form that started the run of repeats.
    """
    forms = parse_sale_forms(t, batch.where("action = 'add'")).where(is_valid())
    alike = Window.partitionBy(*EDITABLE).orderBy("submitted_at", "seq")
    soon = F.lag("submitted_at").over(alike) + F.make_dt_interval(secs=F.lit(SECONDS)) >= F.col("submitted_at")
    marked = forms.join(batch.select("seq", "submitted_at"), "seq").withColumn("repeat", F.coalesce(soon, F.lit(False)))
    first = F.last(F.when(~F.col("repeat"), F.col("seq")), ignorenulls=True).over(alike)
    return marked.withColumn("first_seq", first).withColumn("first_seq", F.when(F.col("repeat"), F.col("first_seq")))
