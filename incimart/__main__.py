"""Command line: run any published query or the two CSV jobs.

    python -m incimart list
    python -m incimart run top_states --data /data/incidents --show 10
    python -m incimart run monthly_state_trend --data /data/incidents --out /out/trend --format csv
    python -m incimart mart-job --crimes crimes.csv --accidents atus.csv --data /data/incidents \\
        --mart /out/mart --csv /out/mart_csv
    python -m incimart compare-job --own crimes.csv --external case_files.csv \\
        --own-table /out/own --external-table /out/external --comparison /out/comparison

The session takes its master and settings from ``spark-submit`` or the
environment; ``--master`` overrides the master for local runs.
"""

from __future__ import annotations

import argparse
import sys

from incimart.plans import (accidents, cases, crimes, incidents, linkage, maintenance, mart, matching, models, patterns,
                            profiles, reports, response)

QUERY_MODULES = (accidents, cases, crimes, incidents, linkage, maintenance, mart, matching, models, patterns, profiles,
                 reports, response)


def published_queries() -> dict:
    """Every function of the plan modules with the (spark, data_dir) signature."""
    found = {}
    for module in QUERY_MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            code = getattr(fn, "__code__", None)
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
                    and code is not None and code.co_varnames[:2] == ("spark", "data_dir")):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="incimart", description=__doc__.splitlines()[0])
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the published queries")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("query")
    run.add_argument("--data", required=True, help="folder holding the <table>.parquet inputs")
    run.add_argument("--out", help="write the result here instead of printing it")
    run.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    job = sub.add_parser("mart-job", help="build and publish the mart from CSV feeds")
    job.add_argument("--crimes", required=True)
    job.add_argument("--accidents", required=True)
    job.add_argument("--data", required=True, help="folder holding state_catalog.parquet")
    job.add_argument("--mart", required=True)
    job.add_argument("--csv", required=True)
    cmp_ = sub.add_parser("compare-job", help="compare own and external crime feeds per day")
    cmp_.add_argument("--own", required=True)
    cmp_.add_argument("--external", required=True)
    cmp_.add_argument("--own-table", required=True)
    cmp_.add_argument("--external-table", required=True)
    cmp_.add_argument("--comparison", required=True)
    args = parser.parse_args(argv)

    queries = published_queries()
    if args.command == "list":
        for name, fn in queries.items():
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0

    from incimart.session import build_session
    spark = build_session(args.master)
    if args.command == "run":
        if args.query not in queries:
            parser.error(f"unknown query {args.query!r}; see 'list'")
        df = queries[args.query](spark, args.data)
        if args.out:
            from incimart.sources.csv_io import write_csv
            if args.format == "csv":
                write_csv(df, args.out)
            else:
                df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    elif args.command == "mart-job":
        from incimart.plans.jobs import run_emergency_mart_job
        from incimart.sources.tables import read_catalog
        res = run_emergency_mart_job(spark, args.crimes, args.accidents, read_catalog(spark, args.data),
                                     args.mart, args.csv)
        print(res.metrics)
    else:
        from incimart.plans.jobs import run_source_comparison_job
        res = run_source_comparison_job(spark, args.own, args.external, args.own_table,
                                        args.external_table, args.comparison)
        print(res.metrics)
    return 0


if __name__ == "__main__":
    sys.exit(main())
