"""Command-line runner for the named jobs.

    python -m weblens list
    python -m weblens run access_report --tables /data/tables --show 20
    python -m weblens run daily_traffic --tables /data/tables --out /data/out/daily

``run`` reads the raw tables from ``--tables`` and either prints the first
rows (``--show``) or writes the whole result as Parquet to a new folder
(``--out``).  Spark settings come from the usual ``spark-submit`` options.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from weblens.plans import access, cells, journeys, pageviews, scores, staff, tables, text, traffic, visits

_MODULES = (access, traffic, visits, journeys, pageviews, scores, text, cells, staff, tables)
_HELPERS = {"access_lines", "access_log", "track_store", "track_log", "page_views", "scores", "tokens",
            "puts", "register_click_table", "sql_view", "write_puts", "word_count_jdbc_export"}


def jobs() -> dict[str, Callable]:
    """Every public job ``name(spark, root, ...)`` of the plan modules."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in _HELPERS:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m weblens", description="Run weblens jobs.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding the raw tables")
    target = run.add_mutually_exclusive_group(required=True)
    target.add_argument("--show", type=int, metavar="N", help="print the first N rows")
    target.add_argument("--out", help="write the result as Parquet to this new folder")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name, fn in available.items():
            summary = (inspect.getdoc(fn) or "").splitlines()[0] if fn.__doc__ else ""
            print(f"{name:32s} {summary}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'list'")

    from weblens.session import build_session
    spark = build_session()
    result = available[args.job](spark, args.tables)
    if args.show is not None:
        result.show(args.show, truncate=False)
    else:
        result.write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
