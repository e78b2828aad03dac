"""millstone: sales analytics for a flour mill's sales records, on Spark.

Every operator is a lazy DataFrame-in, DataFrame-out function over the
eight-table sales model (sales, customers, products, sales agents, users,
provinces, cities, towns).  Runnable jobs that read a data folder and return
a result live in :mod:`millstone.plans`.
"""

__version__ = "0.1.0"
