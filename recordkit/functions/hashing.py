"""Reproducible string hash for output sharding.

Shard files must not move when the cluster, Spark version or partition count changes,
so the shard of a key is derived from the key alone with the classic 31-multiplier
string hash over UTF-16 code units:

    h = 0;  for each UTF-16 unit u:  h = (31 * h + u) mod 2^32
    hash = h with the top bit cleared;  shard = hash mod n

Spark's ``hash`` (Murmur3) and ``repartition(n, key)`` would place keys differently.
The expression stays inside Spark's code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordkit.functions.fields import ColumnOrName, _col

_MOD = 4294967296  # 2^32
_LOW_31_BITS = 0x7FFFFFFF
# Keys up to this many characters, all in the Basic Multilingual Plane, take the
# unrolled path; others (rare) take the general lambda path.
_UNROLLED_CHARS = 16
_POWERS_OF_31 = [pow(31, k, _MOD) for k in range(_UNROLLED_CHARS)]
_ABOVE_BMP = "[\\x{10000}-\\x{10FFFF}]"


def string_hash31(key: ColumnOrName) -> Column:
    """Non-negative 31-bit hash of a string key (see module docstring); NULL stays NULL.

    For short keys without characters above U+FFFF each character is one UTF-16 unit,
    so the hash is sum(unit_j * 31^j) over the units counted from the end: a fixed sum
    of code-generated terms with constant weights. Spark interprets lambda functions
    row by row, so the general form is used only when the short form does not apply.
    """
    s = _col(key)
    n = F.length(s)
    total = None
    for j, weight in enumerate(_POWERS_OF_31):
        unit = F.ascii(F.substring(s, n - j, 1)).cast("bigint")
        term = F.when(n > j, unit * F.lit(weight)).otherwise(F.lit(0).cast("bigint"))
        total = term if total is None else total + term
    short = (total % F.lit(_MOD)).bitwiseAND(F.lit(_LOW_31_BITS)).cast("int")
    fits = (n <= _UNROLLED_CHARS) & ~s.rlike(_ABOVE_BMP)
    return F.when(fits, short).otherwise(_string_hash31_general(s))


def _string_hash31_general(s: Column) -> Column:
    """The hash folded over the key's UTF-16 units with a lambda (any length)."""
    units = F.regexp_extract_all(F.hex(F.encode(s, "UTF-16BE")), F.lit("(.{4})"), 1)
    h = F.aggregate(
        units,
        F.lit(0).cast("bigint"),
        lambda acc, u: F.pmod(acc * 31 + F.conv(u, 16, 10).cast("bigint"), F.lit(_MOD)),
    )
    return h.bitwiseAND(F.lit(_LOW_31_BITS)).cast("int")


def shard_of(key: ColumnOrName, n: int) -> Column:
    """Shard number in [0, n) of a string key."""
    if n < 1:
        raise ValueError("number of shards must be positive")
    return F.pmod(string_hash31(key), F.lit(n)).cast("int")
