"""Adding expensive computed columns exactly once.

Spark pushes a filter below the projection that computes the columns it
tests, substituting the expressions into the filter.  For a JSON parse that
means parsing every row again in the filter.  Columns added through a
one-row generator are computed once, and filters on them stay above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` with ``columns`` added, each evaluated once per row."""
    one_row = F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))
    return df.select("*", F.inline(one_row))
