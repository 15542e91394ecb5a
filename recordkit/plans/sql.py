"""SQL building blocks for the result SQL: DuckDB statements of what the queries return.

The result SQL runs on DuckDB over the same tables registered as views under their
names; the tests compare every query that has one with its result.
"""

from __future__ import annotations


def fields_sql(col: str, sep: str = "chr(9)") -> str:
    """DuckDB expression: fields of ``col`` split at ``sep``, trailing empties dropped."""
    return (
        f"CASE WHEN {col} IS NULL THEN []::VARCHAR[] "
        f"WHEN {col} = '' THEN [''] "
        f"WHEN rtrim({col}, {sep}) = '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({col}, {sep}), {sep}) END"
    )


def strict_int_sql(expr: str) -> str:
    """DuckDB expression: optional sign and ASCII digits in 32-bit range, else NULL."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS INTEGER) END"


# Every grade line with its fields, field count and strictly parsed fourth field.
GRADE_FIELDS_CTE = f"""
grade_fields AS (
    SELECT line_id, file_name, line_no, line, written_at, arrived_at,
           {fields_sql('line')} AS fields
    FROM grade_lines
),
grade_parsed AS (
    SELECT *, CAST(len(fields) AS INTEGER) AS n_fields,
           fields[1] AS student_id, fields[2] AS name, fields[3] AS class_name,
           fields[4] AS score_text, {strict_int_sql('fields[4]')} AS score
    FROM grade_fields
),
grade_records AS (
    SELECT line_id, student_id, name, class_name, score, score_text, n_fields,
           file_name, written_at, arrived_at
    FROM grade_parsed
    WHERE n_fields >= 4 AND score IS NOT NULL
)"""


def residence_keys_cte(name: str = "residence_keys") -> str:
    return f"""
{name} AS (
    SELECT DISTINCT f[1] AS student_id
    FROM (SELECT {fields_sql('line')} AS f FROM residence_lines)
    WHERE len(f) = 4
)"""


def tokens_sql(table: str, col: str, sep: str, extra: str = "") -> str:
    """DuckDB subquery: one row per token of ``col`` with its 1-based position."""
    return f"""(
    SELECT {extra} UNNEST(f) AS token, generate_subscripts(f, 1) AS token_no
    FROM (SELECT *, {fields_sql(col, sep)} AS f FROM {table})
)"""


def string_hash31_sql(expr: str) -> str:
    """DuckDB expression: the 31-bit string hash over UTF-16 units (see
    recordkit.functions.hashing); code points above U+FFFF become surrogate pairs."""
    return (
        f"(list_reduce(flatten(list_transform(regexp_extract_all({expr}, '(?s).'), "
        "lambda c: CASE WHEN unicode(c) > 65535 THEN "
        "[55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)] "
        "ELSE [unicode(c)] END)), "
        "lambda h, u: (h * 31 + u) % 4294967296, 0::BIGINT) & 2147483647)"
    )


def slots_sql(source: str, value: str = "score", descending: bool = True,
              prefix: str = "s", n: int = 5) -> str:
    """DuckDB: per class, the ``n`` highest (or lowest) values of ``source`` in wide
    slots ``<prefix>1..<prefix>n``, NULL where the class has fewer."""
    order = "DESC" if descending else "ASC"
    slots = ", ".join(
        f"max(CASE WHEN rn = {i} THEN {value} END) AS {prefix}{i}" for i in range(1, n + 1)
    )
    return f"""
SELECT class_name, {slots}
FROM (SELECT class_name, {value},
             row_number() OVER (PARTITION BY class_name ORDER BY {value} {order}) AS rn
      FROM {source})
WHERE rn <= {n}
GROUP BY class_name"""


def once_per_line_sql(source: str) -> str:
    """DuckDB: rows of ``source`` with each line_id once, from its earliest delivery."""
    return f"SELECT * FROM {source} QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY arrived_at) = 1"


#: Grade lines with exactly four fields and a valid score, each line once.
SCORE_LINES_CTE = f"""{GRADE_FIELDS_CTE},
score_lines AS ({once_per_line_sql('(SELECT * FROM grade_parsed WHERE n_fields = 4 AND score IS NOT NULL)')})"""

#: Greatest for the latest line: the last written file, the last line in it.
LINE_ORDER_SQL = "written_at DESC, file_name DESC, line_no DESC, line_id DESC"

#: Each student's place by the latest residence line.
RESIDENCE_NOW_CTE = f"""
residence_parsed AS (SELECT *, {fields_sql('line')} AS f FROM residence_lines),
residence_now AS (
    SELECT f[1] AS student_id, f[2] AS province, f[3] AS city
    FROM ({once_per_line_sql('(SELECT * FROM residence_parsed WHERE len(f) = 4)')})
    QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY {LINE_ORDER_SQL}) = 1
)"""
