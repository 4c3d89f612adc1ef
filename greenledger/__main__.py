"""Command line: run one analysis over a folder of tables, or the batch job.

    python -m greenledger list
    python -m greenledger run esg_master /data/esg --show 20
    python -m greenledger run scope3_share /data/esg --out /data/out/scope3_share
    python -m greenledger etl /data/incoming /data/catalog /data/exports/master.csv [--no-validate]

``--out`` writes the result as Parquet (a new committed version of that
folder); ``--show`` prints the first rows.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from greenledger.plans import etl, jobs
from greenledger.session import build_session
from greenledger.sources import storage


def available() -> dict[str, object]:
    """Jobs that take (spark, source_dir), by name."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params == ["spark", "source_dir"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run it; returns the exit status."""
    parser = argparse.ArgumentParser(prog="greenledger", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the analyses")
    run = sub.add_parser("run", help="run one analysis")
    run.add_argument("query")
    run.add_argument("source_dir")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=0)
    run.add_argument("--master")
    batch = sub.add_parser("etl", help="load, validate and export")
    batch.add_argument("source_dir")
    batch.add_argument("catalog")
    batch.add_argument("export")
    batch.add_argument("--no-validate", action="store_true")
    batch.add_argument("--master")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(available().items()):
            summary = " ".join((fn.__doc__ or "").split())
            print(f"{name:32s} {summary}")
        return 0
    spark = build_session(args.master)
    if args.command == "run":
        queries = available()
        if args.query not in queries:
            parser.error(f"unknown query {args.query!r}; see 'list'")
        df = queries[args.query](spark, args.source_dir)
        if args.out:
            print(storage.commit_version(spark, args.out, df))
        if args.show or not args.out:
            df.show(args.show or 20, truncate=False)
        return 0
    result = etl.run_etl(spark, args.source_dir, args.catalog, args.export, validate=not args.no_validate)
    result.loads.show(truncate=False)
    print(f"export: {result.export} ({result.exported_rows} rows)\nleaderboard: {result.leaderboard}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
