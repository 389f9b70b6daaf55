"""The two silver quality checks.

Both checks, and the row count used to size the output, are computed in one
aggregation, so a load costs one action before its write.  Check 1 counts
rows without a product id; check 2 counts rows with a negative selling or
list price (each row once; null and NaN are no violation).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_PRODUCT_ID = "null_product_id"
NEGATIVE_PRICE = "negative_price"
PASSED = "passed"


class QualityCheckError(ValueError):
    """A quality check found violations; the load writes nothing."""

    def __init__(self, check: str, violations: int):
        self.check = check
        self.violations = violations
        super().__init__(f"quality check {check} failed: {violations} rows")


def null_id_count() -> Column:
    return F.count_if(F.col("product_id").isNull())


def negative_price_count() -> Column:
    return F.count_if((F.col("price") < 0) | (F.col("original_price") < 0))


def first_failure(null_ids: Column, negative_rows: Column) -> tuple[Column, Column]:
    """The first failing check in order, with its count; 'passed' and 0."""
    check = (
        F.when(null_ids > 0, F.lit(NULL_PRODUCT_ID))
        .when(negative_rows > 0, F.lit(NEGATIVE_PRICE))
        .otherwise(F.lit(PASSED))
    )
    violations = (
        F.when(null_ids > 0, null_ids)
        .when(negative_rows > 0, negative_rows)
        .otherwise(F.lit(0).cast("bigint"))
    )
    return check, violations


def quality_report(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Both check counts and the first failure, per group of ``by``."""
    by = by or []
    counts = (df.groupBy(*by) if by else df).agg(
        null_id_count().alias("null_ids"),
        negative_price_count().alias("negative_price_rows"),
    )
    check, violations = first_failure(F.col("null_ids"), F.col("negative_price_rows"))
    return counts.select(
        *by,
        check.alias("failed_check"),
        violations.alias("violations"),
        "null_ids",
        "negative_price_rows",
    )


@dataclass(frozen=True)
class GateResult:
    rows: int
    null_ids: int
    negative_price_rows: int


def enforce_quality(df: DataFrame) -> GateResult:
    """Runs both checks and the row count in one action; raises
    :class:`QualityCheckError` for the first failing check."""
    row = df.agg(
        F.count(F.lit(1)).alias("rows"),
        null_id_count().alias("null_ids"),
        negative_price_count().alias("negative_price_rows"),
    ).first()
    result = GateResult(int(row["rows"]), int(row["null_ids"]), int(row["negative_price_rows"]))
    if result.null_ids > 0:
        raise QualityCheckError(NULL_PRODUCT_ID, result.null_ids)
    if result.negative_price_rows > 0:
        raise QualityCheckError(NEGATIVE_PRICE, result.negative_price_rows)
    return result


# Reference SQL (DuckDB dialect) of the per-object report over ``listings``.
QUALITY_REPORT_BY_OBJECT_SQL = """
WITH c AS (
  SELECT object_name,
    count(*) FILTER (WHERE product_id IS NULL) AS null_ids,
    count(*) FILTER (WHERE price < 0 OR original_price < 0) AS negative_price_rows
  FROM listings GROUP BY object_name)
SELECT object_name,
  CASE WHEN null_ids > 0 THEN 'null_product_id'
       WHEN negative_price_rows > 0 THEN 'negative_price' ELSE 'passed' END AS failed_check,
  CASE WHEN null_ids > 0 THEN null_ids
       WHEN negative_price_rows > 0 THEN negative_price_rows ELSE 0 END AS violations,
  null_ids, negative_price_rows
FROM c
"""
