"""Command line: run the whole batch, or print one job's result.

    python -m staffwise run-all --source /data/hr --root /shared/staffwise
    python -m staffwise show attrition_by_department --source /data/hr
"""

from __future__ import annotations

import argparse

from staffwise.plans import checks, models, profiling, reports, warehouse
from staffwise.session import build_session

MODULES = (reports, checks, profiling, models)


def _job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="staffwise", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master, for example local[8]")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run-all", help="load, check, store, report, profile and train")
    run.add_argument("--source", required=True, help="folder holding <table>.parquet per raw table")
    run.add_argument("--root", default=None, help="storage root for tables, reports and models")
    show = sub.add_parser("show", help="print the result of one report, check, profile or model job")
    show.add_argument("job")
    show.add_argument("--source", required=True)
    show.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)

    spark = build_session(master=args.master)
    if args.command == "run-all":
        warehouse.run_all(spark, args.source, root=args.root).show(100, truncate=False)
    else:
        _job(args.job)(spark, args.source).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
