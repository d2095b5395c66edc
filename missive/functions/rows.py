"""Selecting rows by a condition on computed columns without recomputing them.

The optimizer pushes a ``filter`` below the projections that compute the columns it tests,
substituting their expressions. When those are expensive (parsing and flattening answers,
reading letter layouts) and referenced several times, the pushed filter evaluates them
again, several times per row. ``keep_rows`` selects rows through a generator instead: each
row becomes an array of zero or one struct that ``inline`` expands, which the optimizer does
not move, so every column is computed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` is true (null counts as false)."""
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.select(F.inline(F.when(F.coalesce(condition, F.lit(False)), F.array(row))))
