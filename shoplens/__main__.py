"""Command line: run one report over a tables folder.

    python -m shoplens list
    python -m shoplens daily_gmv /data/shop [--out /data/reports/daily_gmv] [--master local[8]]
    python -m shoplens users_in_country /data/shop --set country=DE

Without ``--out`` the first rows in order of the columns are printed; with it the result is written
as Parquet, replacing what is there. ``--set`` gives a report's parameters other values than the usual ones.
"""

from __future__ import annotations

import argparse
import inspect

from shoplens.operators import (
    approx,
    attribution,
    audiences,
    breaks,
    customers,
    engagement,
    experiments,
    journeys,
    lifecycle,
    models,
    paths,
    quality,
    recommendations,
    revenue,
    segments,
    sequences,
    sessions,
)
from shoplens.plans import (
    behaviour_reports,
    estimate_reports,
    lifecycle_reports,
    metric_reports,
    publish,
    segment_reports,
    sequence_reports,
)
from shoplens.session import build_session

MODULES = (
    segment_reports,
    metric_reports,
    sequence_reports,
    lifecycle_reports,
    behaviour_reports,
    estimate_reports,
    publish,
)


OPERATORS = (
    approx, attribution, audiences, breaks, customers, engagement, experiments, journeys, lifecycle, models, paths,
    quality, recommendations, revenue, segments, sequences, sessions,
)


def describe(name: str, fn) -> str:
    """First docstring line of the job, or of the operator it runs."""
    doc = inspect.getdoc(fn)
    if not doc:
        for module in OPERATORS:
            op = getattr(module, name, None)
            if op is not None and inspect.getdoc(op):
                doc = inspect.getdoc(op)
                break
    return doc.splitlines()[0] if doc else ""


def reports() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("run_") and fn.__module__ == module.__name__:
                found[name[4:]] = fn
    return found


def parameters(fn, settings: list[str]) -> dict:
    """``name=value`` settings as arguments of a report; a parameter that is usually a number takes a number."""
    usual = {n: p.default for n, p in inspect.signature(fn).parameters.items() if p.default is not inspect.Parameter.empty}
    values = {}
    for setting in settings:
        name, _, text = setting.partition("=")
        if name not in usual or not isinstance(usual[name], (int, float, str, type(None))):
            raise ValueError(f"can't set {name!r}; this report takes {', '.join(sorted(usual)) or 'no parameters'}")
        is_number = isinstance(usual[name], (int, float))
        values[name] = text if not is_number else int(text) if text.lstrip("-").isdigit() else float(text)
    return values


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shoplens", description="Run a shoplens report over a tables folder.")
    parser.add_argument("report", help="report name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet datasets")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="set a parameter of the report")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    available = reports()
    if args.report == "list":
        for name in sorted(available):
            print(f"{name:32s} {describe(name, available[name])}")
        return
    if args.report not in available or not args.tables_dir:
        parser.error(f"unknown report {args.report!r} or missing tables_dir; try 'list'")
    try:
        settings = parameters(available[args.report], args.set)
    except ValueError as error:
        parser.error(str(error))
    spark = build_session(args.master)
    result = available[args.report](spark, args.tables_dir, **settings)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.orderBy(*result.columns).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
