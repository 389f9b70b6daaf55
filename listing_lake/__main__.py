"""Command line for scheduled runs, e.g. with spark-submit:

    python -m listing_lake daily-run --root DIR --lake URI --crawl ID [--as-of DATE]
    python -m listing_lake bronze-to-silver --file PATH --lake URI [--as-of DATE]
    python -m listing_lake load-history --root DIR --history PATH
    python -m listing_lake backfill --root DIR --history PATH --first DATE --last DATE
    python -m listing_lake report NAME --root DIR [--out PATH]

``--root`` is the folder of the stored ``api_pages``, ``feed_lines`` and
``listings`` tables; ``report`` runs one of the reports in
:mod:`listing_lake.plans.runs` (``run_<NAME>``) and writes it as Parquet,
or prints a sample when no output is given.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from listing_lake.plans import jobs, runs
from listing_lake.session import apply_recommended_conf
from listing_lake.sources import catalog, tables


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="listing_lake")
    sub = p.add_subparsers(dest="command", required=True)

    daily = sub.add_parser("daily-run", help="extract, land, clean, check, publish one crawl")
    daily.add_argument("--root", required=True)
    daily.add_argument("--lake", required=True)
    daily.add_argument("--crawl", required=True)
    daily.add_argument("--as-of", type=_date)

    b2s = sub.add_parser("bronze-to-silver", help="load one landed batch or feed file into silver")
    b2s.add_argument("--file", required=True)
    b2s.add_argument("--lake", required=True)
    b2s.add_argument("--as-of", type=_date)

    hist = sub.add_parser("load-history", help="load or reload every batch into the history")
    hist.add_argument("--root", required=True)
    hist.add_argument("--history", required=True)

    back = sub.add_parser("backfill", help="rebuild the history of a range of crawl dates")
    back.add_argument("--root", required=True)
    back.add_argument("--history", required=True)
    back.add_argument("--first", type=_date, required=True)
    back.add_argument("--last", type=_date, required=True)

    rep = sub.add_parser("report", help="run one report")
    rep.add_argument("name")
    rep.add_argument("--root", required=True)
    rep.add_argument("--out")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = apply_recommended_conf(SparkSession.builder.appName("listing_lake").getOrCreate())
    if args.command == "daily-run":
        run = jobs.daily_catalog_run(
            spark, tables.api_pages(spark, args.root), args.crawl, args.lake, as_of=args.as_of
        )
        print(f"batch {run.batch.path} ({run.batch.records} records); "
              f"silver {run.silver.rows} rows; gold {sorted(run.gold.values())}")
    elif args.command == "bronze-to-silver":
        catalog.create_namespaces(spark, [catalog.SILVER], f"{args.lake}/warehouse")
        load = jobs.bronze_file_to_silver(spark, args.file, args.as_of)
        print(f"silver {load.table}: {load.rows} rows")
    elif args.command == "load-history":
        jobs.load_history(tables.listings(spark, args.root), args.history)
    elif args.command == "backfill":
        jobs.backfill_history(tables.listings(spark, args.root), args.history, args.first, args.last)
    else:
        report = getattr(runs, f"run_{args.name}", None)
        if report is None:
            print(f"unknown report {args.name}", file=sys.stderr)
            return 2
        df = report(spark, args.root)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
