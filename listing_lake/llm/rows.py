"""Telling rows apart where ids may repeat or be null."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_lake.session import work_dir


def numbered_rows(documents: DataFrame) -> DataFrame:
    """The rows with a ``row`` number of their own, as a struct ``document``
    that keeps their columns apart from others.

    A ``doc_id`` that no row lacks or shares is that number.  Otherwise the rows
    are stored with new numbers, which then hold however often they are read.
    """
    document = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document")
    if dict(documents.dtypes)["doc_id"] == "bigint" and _are_keys(documents.select("doc_id")):
        return documents.select(F.col("doc_id").alias("row"), document)
    folder = work_dir(documents.sparkSession, "rows")
    documents.select(F.monotonically_increasing_id().alias("row"), document).write.parquet(folder)
    return documents.sparkSession.read.parquet(folder)


def _are_keys(ids: DataFrame) -> bool:
    return ids.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty()


def stored_place() -> Column:
    """Ascends in the order in which rows were written to Parquet files."""
    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long")
    return F.shiftleft(part, 40) + F.col("_metadata.row_index")
