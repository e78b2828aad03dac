"""Run one job over a data folder from the command line.

    python -m millstone JOB DATA_DIR [--master local[8]] [--show N] [--out PATH]

JOB is the name of any job in millstone.plans (for example
regional_performance or record_sales).  With --out, the result is written as
Parquet to a new folder PATH; otherwise the first N rows are shown.
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil

import millstone.plans
from millstone.session import build_session


def find_job(name: str):
    """The job function called ``name`` in any module of millstone.plans."""
    for info in pkgutil.iter_modules(millstone.plans.__path__):
        module = importlib.import_module(f"millstone.plans.{info.name}")
        job = getattr(module, name, None)
        if callable(job) and getattr(job, "__module__", "") == module.__name__:
            return job
    raise SystemExit(f"unknown job: {name}")


def main() -> None:
    """Parse the command line, run the job and show or write its result."""
    parser = argparse.ArgumentParser(prog="millstone", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--master", default=None)
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out", default=None)
    args = parser.parse_args()
    spark = build_session(args.master)
    result = find_job(args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
