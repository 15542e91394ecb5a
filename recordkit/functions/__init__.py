"""Column expressions shared by all operators (JVM-side, code-generated)."""

from recordkit.functions.fields import (
    digits_value,
    field,
    is_digits,
    join_fields,
    split_fields,
    strict_int,
)
from recordkit.functions.hashing import shard_of, string_hash31

__all__ = [
    "digits_value",
    "field",
    "is_digits",
    "join_fields",
    "shard_of",
    "split_fields",
    "strict_int",
    "string_hash31",
]
