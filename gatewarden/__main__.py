"""Run one report or job from the command line.

    python -m gatewarden REPORT TABLES_DIR [--out PATH] [--show N]

On a cluster, ship the package and submit this file:

    zip -r gatewarden.zip gatewarden
    spark-submit --py-files gatewarden.zip gatewarden/__main__.py REPORT TABLES_DIR --out PATH

REPORT is a function of `gatewarden.plans.reports` or `gatewarden.plans.jobs`.
With --out the result is written as Parquet to PATH; otherwise the first N rows
are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from gatewarden.plans import jobs, reports


def available() -> dict:
    """Reports and jobs that take (spark, tables_dir), by name."""
    found = {}
    for module in (reports, jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run one report or job, show or write its result."""
    runnable = available()
    parser = argparse.ArgumentParser(prog="gatewarden", description=__doc__.split("\n")[0])
    parser.add_argument("report", choices=sorted(runnable))
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"gatewarden-{args.report}").getOrCreate()
    result = runnable[args.report](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
