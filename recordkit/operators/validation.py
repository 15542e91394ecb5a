"""Record-shape validation: split the input by field count, keeping the rejects.

A NULL line has no fields, so every row lands on exactly one side; the two operators
partition their input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordkit.functions.fields import split_fields, strict_int


def field_count(col: str, sep: str = "\t") -> Column:
    return F.size(split_fields(col, sep)).cast("int")


def filter_well_formed(df: DataFrame, col: str = "line", n: int = 4, sep: str = "\t") -> DataFrame:
    """Rows whose ``col`` has exactly ``n`` fields, unchanged."""
    return df.where(field_count(col, sep) == n)


def malformed_rows(
    df: DataFrame, col: str = "line", n: int = 4, sep: str = "\t", count_col: str = "n_fields"
) -> DataFrame:
    """Rows whose ``col`` does not have exactly ``n`` fields, with their field count."""
    from recordkit.operators.projection import with_fields

    staged = with_fields(df, col, sep, df.columns, "_fields")
    return staged.select(*df.columns, F.size("_fields").cast("int").alias(count_col)).where(
        F.col(count_col) != n
    )


def reject_reason(fields: Column, n: int = 4, value_index: int = 3) -> Column:
    """'fields' for a wrong field count, 'score' for a bad integer at ``value_index``,
    NULL for an accepted record."""
    return (
        F.when(F.size(fields) != n, F.lit("fields"))
        .when(strict_int(F.get(fields, value_index)).isNull(), F.lit("score"))
    )
