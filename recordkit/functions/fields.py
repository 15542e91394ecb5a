"""Column expressions for delimited text records.

Lines are split the way the line-oriented batch jobs have always split them: at every
occurrence of a one-character separator, keeping leading and inner empty fields and
dropping trailing ones. So an empty line has one empty field, a line made only of
separators has none, and a NULL line has none. Spark's own ``split`` keeps trailing
empty fields, so it is wrapped here and every operator shares this one expression.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Optional sign, then ASCII digits only; \A and \z anchor the whole value, because
# Java's `$` would also accept a value that ends in a line terminator such as "\r".
SIGNED_INT_PATTERN = r"\A[+-]?[0-9]+\z"
DIGITS_PATTERN = r"\A[0-9]+\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _check_sep(sep: str) -> str:
    if len(sep) != 1:
        raise ValueError(f"separator must be exactly one character, got {sep!r}")
    return re.escape(sep)


def split_fields(line: ColumnOrName, sep: str = "\t") -> Column:
    """Fields of ``line`` split at every ``sep``, trailing empty fields dropped.

    '' -> [''];  '\\t\\t' -> [];  NULL -> [];  'a\\t\\tc\\t' -> ['a', '', 'c'].
    """
    pattern = _check_sep(sep)
    s = _col(line)
    trimmed = F.rtrim(s, F.lit(sep))
    empty = F.array().cast("array<string>")
    return (
        F.when(s.isNull(), empty)
        .when(s == "", F.array(F.lit("")))
        .when(trimmed == "", empty)
        .otherwise(F.split(trimmed, pattern, -1))
    )


def field(fields: ColumnOrName, index: int) -> Column:
    """The field at 0-based ``index``, NULL when the record is shorter."""
    return F.get(_col(fields), index)


def strict_int(text: ColumnOrName) -> Column:
    """A 32-bit integer written as an optional sign and ASCII digits, else NULL.

    ' 85', '85.0', '85\\r', full-width digits and values outside the int range are NULL;
    '+085' is 85. A bare cast would accept surrounding spaces, so the shape is checked
    first.
    """
    s = _col(text)
    return F.when(s.rlike(SIGNED_INT_PATTERN), s.try_cast("int"))


def is_digits(text: ColumnOrName) -> Column:
    """True when the value is one or more ASCII digits and nothing else."""
    return F.coalesce(_col(text).rlike(DIGITS_PATTERN), F.lit(False))


def digits_value(text: ColumnOrName) -> Column:
    """Value of a digit-only token as int; NULL for other tokens.

    A digit-only token beyond 2147483647 fails the query: a count or mean over such
    input has no defined 32-bit value, and silently skipping it would change results.
    """
    s = _col(text)
    value = s.try_cast("int")
    return F.when(
        is_digits(s),
        F.when(
            value.isNull(),
            F.raise_error(F.concat(F.lit("numeric token out of 32-bit range: "), s)),
        ).otherwise(value),
    )


def join_fields(cols: list[ColumnOrName], sep: str = "\t") -> Column:
    """One delimited line from ``cols``; NULL values are written as empty fields.

    ``concat_ws`` alone skips NULLs and would shift the fields after them.
    """
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols])
