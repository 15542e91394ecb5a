"""Positional projection of delimited records into named, typed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordkit.functions.fields import split_fields, strict_int

FieldSpec = dict[str, tuple[int, str]]


def with_fields(df: DataFrame, col: str, sep: str = "\t", keep: list[str] | None = None,
                name: str = "_fields") -> DataFrame:
    """[*keep, name]: the fields of ``col``, split once per row.

    The split is produced by a one-element ``explode`` (a Generate node). Filters on the
    fields then stay above it; over a plain projection the optimizer would substitute
    the split into every predicate that uses it and split each line several times.
    """
    keep = df.columns if keep is None else list(keep)
    return df.select(*keep, F.explode(F.array(split_fields(col, sep))).alias(name))


def project_fields(
    df: DataFrame,
    col: str,
    spec: FieldSpec,
    sep: str = "\t",
    on_error: str = "drop",
    keep: list[str] | None = None,
    min_fields: int = 0,
    exact_fields: int | None = None,
) -> DataFrame:
    """Pick fields by 0-based position, name them and parse the integer ones.

    ``spec`` maps an output name to ``(index, type)``, type "string" or "int". A string
    field past the end of the record is NULL. A record is invalid when it has fewer than
    ``min_fields`` fields (or not exactly ``exact_fields``) or an "int" field is not an
    optional sign followed by ASCII digits within the 32-bit range. Invalid records are
    dropped (``on_error="drop"``), fail the query (``"fail"``) or are kept with NULLs
    (``"null"``).
    """
    if on_error not in ("drop", "fail", "null"):
        raise ValueError("on_error must be 'drop', 'fail' or 'null'")
    keep = list(keep or [])
    staged = with_fields(df, col, sep, keep)
    n = F.size("_fields")
    bad = n < min_fields if min_fields else F.lit(False)
    if exact_fields is not None:
        bad = bad | (n != exact_fields)
    outputs = []
    for name, (index, kind) in spec.items():
        raw = F.get("_fields", index)
        if kind == "int":
            value = strict_int(raw)
            bad = bad | value.isNull()
        elif kind == "string":
            value = raw
        else:
            raise ValueError(f"unsupported field type {kind!r}")
        outputs.append(value.alias(name))
    if on_error == "drop":
        staged = staged.where(~bad)
    elif on_error == "fail":
        staged = staged.where(
            F.when(bad, F.raise_error(F.lit("malformed record"))).otherwise(F.lit(True))
        )
    return staged.select(*keep, *outputs)
