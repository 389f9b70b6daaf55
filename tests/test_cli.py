"""The command line runs reports, history loads and the daily chain."""

from __future__ import annotations

from listing_lake.__main__ import main
from listing_lake.sources.history import read_history


def test_report_and_history(spark, sf0001, scratch):
    assert main(["report", "brand_summary", "--root", sf0001, "--out", f"{scratch}/brands"]) == 0
    assert spark.read.parquet(f"{scratch}/brands").count() > 0
    assert main(["report", "no_such_report", "--root", sf0001]) == 2
    assert main(["load-history", "--root", sf0001, "--history", f"{scratch}/history"]) == 0
    assert read_history(spark, f"{scratch}/history").count() > 0
    assert main(["backfill", "--root", sf0001, "--history", f"{scratch}/history",
                 "--first", "2025-01-01", "--last", "2025-12-31"]) == 0


def test_daily_run(spark, sf0001, scratch, capsys):
    crawl = spark.read.parquet(f"{sf0001}/api_pages.parquet").agg({"crawl_id": "max"}).first()[0]
    assert main(["daily-run", "--root", sf0001, "--lake", f"{scratch}/lake",
                 "--crawl", crawl, "--as-of", "2025-09-13"]) == 0
    assert "silver" in capsys.readouterr().out
