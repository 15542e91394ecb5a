"""Pairs of keys that are one typing error apart, without comparing all keys.

Two strings that differ by one replaced character are equal once that place is masked; a
string that lacks one character of another equals it once that character is left out. So
every key is listed with each of its characters masked and left out, and equal entries meet
in an ordinary join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _entries(key: str, whole_tag: int, shorter_tag: int) -> Column:
    """Hashes of ``key`` as it is, with every character masked, and with every one left out."""
    text = F.col(key)
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))

    def without(i: Column) -> tuple[Column, Column]:
        return F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))

    masked = F.transform(places, lambda i: F.xxhash64(F.lit(0), i, F.length(text), F.concat(*without(i))))
    shorter = F.transform(places, lambda i: F.xxhash64(F.lit(shorter_tag), F.concat(*without(i))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(F.lit(whole_tag), text)), masked, shorter))


def one_edit_apart(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """[left_key, right_key]: every pair of a key of ``left`` and one of ``right`` that turn
    into each other by adding, leaving out or replacing exactly one character.

    Both sides hold distinct keys; NULL pairs with nothing. Entries are 64-bit hashes, so a
    key of n characters costs 2n + 1 numbers; pairs that only share a hash are told apart by
    their edit distance. Keys that differ in one place share an entry, so entries have as
    many members as results.
    """
    entry_a = left.select(left_key, F.explode(_entries(left_key, 1, 2)).alias("_entry"))
    entry_b = right.select(right_key, F.explode(_entries(right_key, 2, 1)).alias("_entry"))
    return entry_a.join(entry_b, "_entry").where(
        F.levenshtein(left_key, right_key, 1) == 1).select(left_key, right_key).distinct()
