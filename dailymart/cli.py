"""Run one query and write its result as Parquet.

    python -m dailymart.cli QUERY BASE OUT [--mode overwrite] [--warehouse FOLDER]
    spark-submit --py-files dailymart.zip dailymart/cli.py QUERY BASE OUT

QUERY is the name of a query function in ``dailymart.plans`` (for example
``city_monitoring``, ``backfill_companies`` or ``daily_run``); BASE is the folder
holding one ``<table>.parquet`` per input table; OUT is where the result goes. Jobs and
streams keep their tables in FOLDER and go on from what earlier runs left there.
"""

from __future__ import annotations

import argparse
import importlib

from dailymart.plans.runs import lasting_warehouse
from dailymart.session import build_session

PLAN_MODULES = ("mart", "companies", "exports", "listings", "monitoring", "drop_files", "models")


def find_query(name: str):
    """The query function called ``name`` in one of the plans modules."""
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"dailymart.plans.{module_name}")
        query = getattr(module, name, None)
        if callable(query) and not name.startswith("_"):
            return query
    raise SystemExit(f"no query named {name!r}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description="Run one dailymart query and write its result as Parquet.")
    parser.add_argument("query")
    parser.add_argument("base", help="folder holding one <table>.parquet per input table")
    parser.add_argument("out", help="where to write the result")
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite"])
    parser.add_argument("--warehouse", help="folder of lasting tables, for jobs and streams")
    args = parser.parse_args(argv)
    spark = build_session(f"dailymart-{args.query}")
    kept = {"warehouse": lasting_warehouse(spark, args.warehouse)} if args.warehouse else {}
    find_query(args.query)(spark, args.base, **kept).write.mode(args.mode).parquet(args.out)


if __name__ == "__main__":
    main()
