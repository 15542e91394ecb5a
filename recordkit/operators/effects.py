"""Additive levels: how much of a value is due to each of two keys that it is filed under."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordkit.operators.graphs import connected_components
from recordkit.sources.tables import materialize

# The search ends when the squared remainder of the equations has shrunk to this share.
REMAINDER = 1e-24


def _shared_cells(cells: DataFrame, key: str, other: str) -> DataFrame:
    """[key, other, n, total, n_other, total_other, least] for each other key that is filed
    under several keys. One under a single key says nothing about how keys differ."""
    others = materialize(cells.groupBy(other).agg(
        F.count(F.lit(1)).alias("keys"), F.sum("n").alias("n_other"), F.sum("total").alias("total_other"),
        F.min(key).alias("least")).where("keys > 1").drop("keys"), "levels-others")
    return materialize(cells.join(others, other), "levels-cells")


def _levels(shared: DataFrame, key: str, other: str) -> DataFrame:
    """[key, level] that solve the least-squares equations, by conjugate gradients.

    The other keys' levels are eliminated, so a step holds one row per key. It takes two
    joins and two aggregations of the cells; only sums over all keys reach the driver.
    """
    n, share = F.col("n"), F.col("n") / F.col("n_other")
    state = materialize(shared.groupBy(key).agg(
        F.sum(n * (1 - share)).alias("weight"), F.sum(F.col("total") - share * F.col("total_other")).alias("rest"),
    ).select(key, "weight", F.lit(0.0).alias("level"), "rest", (F.col("rest") / F.col("weight")).alias("step")), "levels-state")
    size = F.sum(F.col("rest") * F.col("rest") / F.col("weight"))
    first = before = state.agg(size).first()[0] or 0.0
    while before > REMAINDER * first:
        cells = shared.select(key, other, "n", "n_other").join(state.select(key, "step"), key)
        means = cells.groupBy(other).agg((F.sum(n * F.col("step")) / F.first("n_other")).alias("mean"))
        change = cells.join(means, other).groupBy(key).agg(F.sum(n * (F.col("step") - F.col("mean"))).alias("change"))
        state = materialize(state.join(change, key), "levels-change")
        curve = state.agg(F.sum(F.col("step") * F.col("change"))).first()[0]
        if curve <= 0:
            break
        far = before / curve
        state = state.withColumns({"level": F.col("level") + far * F.col("step"), "rest": F.col("rest") - far * F.col("change")})
        after = state.agg(size).first()[0]
        state = state.select(key, "weight", "level", "rest",
                             (F.col("rest") / F.col("weight") + after / before * F.col("step")).alias("step"))
        before = after
    return state.select(key, "level")


def adjusted_means(values: DataFrame, key: str, other: str, value: str) -> DataFrame:
    """[key, group_name, n, raw_mean, adjusted_mean]: each key's mean value, adjusted for
    what the other keys under it have elsewhere.

    Every key and other key gets a level so that the sum of (value - level - other level)²
    is least. Keys that share other keys, directly or through more keys, form a group, named
    after its smallest key; only within a group can levels be compared. ``adjusted_mean`` is
    the key's level plus the group's mean of the other levels, over all its values. For a key
    alone in its group that is its raw mean.

    Rows in which a column is NULL are ignored. Equal pairs of keys are combined before the
    shuffle, so a key may hold any share of the rows. The number of steps grows with
    how loosely a group hangs together, and is at most about its number of keys.
    """
    cells = materialize(values.dropna(subset=[key, other, value]).groupBy(key, other).agg(
        F.count(F.lit(1)).alias("n"), F.sum(value).alias("total")), "levels-pairs")
    shared = _shared_cells(cells, key, other)
    groups = connected_components(shared.select(key, "least").distinct(), key, "least").select(
        F.col("node").alias(key), F.col("component").alias("group_name"))
    keys = materialize(
        cells.groupBy(key).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        .join(_levels(shared, key, other), key, "left").join(groups, key, "left")
        .withColumns({"level": F.coalesce("level", F.lit(0.0)), "group_name": F.coalesce("group_name", key)}), "levels-keys")
    others = keys.groupBy("group_name").agg(
        ((F.sum("total") - F.sum(F.col("n") * F.col("level"))) / F.sum("n")).alias("others"))
    return keys.join(others, "group_name").select(
        key, "group_name", "n", (F.col("total") / F.col("n")).alias("raw_mean"), (F.col("level") + F.col("others")).alias("adjusted_mean"))
