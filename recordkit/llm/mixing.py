"""Mix sources to target weights under a token budget.

Documents are leaves' contents in a tree of levels, for example domain, language, source.
The budget flows down the tree by the weights of the branches. What a branch cannot fill
(its tokens times the allowed epochs) goes to its siblings first; only what all siblings
together cannot take is left to the level above. Each leaf then draws whole epochs of its
documents and the first documents of one more, in an order shuffled anew for each epoch
by a seed.

Only DataFrame expressions are used. No leaf is ever sorted whole: documents are counted in
slices of the hash that orders them, and only the slice in which the budget ends is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordkit.llm.storage import stored

# Slices of a leaf's shuffled order; the one where the budget ends is sorted.
SLICES = 4096


def word_count(text_col: str) -> Column:
    """Number of words between white space: the size of a text in the budget."""
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"\S+")), F.lit(0)).cast("bigint")


def _weight(weights: dict[str, float] | None, value: Column) -> Column:
    if not weights:
        return F.lit(1.0)
    chosen = F.lit(None).cast("double")
    for name, weight in weights.items():
        chosen = F.when(value == name, F.lit(float(weight))).otherwise(chosen)
    lightest = min((float(w) for w in weights.values() if w > 0), default=0.0)
    return F.coalesce(chosen, F.lit(lightest))


def _share(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """Split ``budget`` of every parent over its children by ``weight``, none above its
    ``capacity``, the parent's capacity being the children's sum.

    A child is full when its capacity per weight is below the level to which the others
    are filled, so in order of capacity per weight the full ones come first.
    """
    siblings = Window.partitionBy(*parents).orderBy(F.col("capacity") / F.col("weight"), "branch")
    before = siblings.rowsBetween(Window.unboundedPreceding, -1)
    after = siblings.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0))) / F.sum("weight").over(after)
    filled = F.col("capacity") <= F.col("weight") * F.col("level")
    # Past the first child that stays below its capacity, all have its level.
    final = F.min(F.when(~filled, F.struct("nth", "level"))).over(Window.partitionBy(*parents))["level"]
    return (
        nodes.withColumn("level", level).withColumn("nth", F.row_number().over(siblings))
        .withColumn("final", final)
        .withColumn("budget", F.least("capacity", F.col("weight") * F.coalesce(
            F.col("final"), F.lit(float("inf")))))
        .drop("level", "nth", "final")
    )


def leaf_budgets(leaves: DataFrame, levels: list[str], budget: float,
                 weights: dict[str, dict[str, float]] | None = None, epochs: int = 4) -> DataFrame:
    """[*levels, tokens, budget] for leaves with their ``tokens``. Leaves below a branch of
    weight 0 are left out."""
    weights = weights or {}
    for level in levels:
        leaves = leaves.where(_weight(weights.get(level), F.col(level)) > 0)
    shared = leaves.select(F.lit(0).alias("root"), *levels, "tokens",
                           (F.col("tokens") * epochs).cast("double").alias("leaf_capacity"))
    total = shared.agg(F.sum("leaf_capacity")).first()[0] or 0.0
    shared = shared.withColumn("budget", F.lit(min(float(budget), float(total))))
    for depth, level in enumerate(levels):
        parents = ["root", *levels[:depth]]
        nodes = shared.groupBy(*parents, level).agg(
            F.sum("leaf_capacity").alias("capacity"), F.first("budget").alias("budget")
        ).withColumn("branch", F.col(level)).withColumn("weight", _weight(weights.get(level), F.col(level)))
        path = [*parents, level]
        given = _share(nodes, parents).select(*[F.col(c).alias(f"of_{c}") for c in path], F.col("budget").alias("given"))
        same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in path]
        shared = shared.drop("budget").join(given, same).withColumnRenamed("given", "budget").select(*shared.columns)
    return shared.select(*levels, "tokens", "budget")


def mix_sources(documents: DataFrame, levels: dict[str, Column], id_col: str, text_col: str,
                weights: dict[str, dict[str, float]] | None = None, budget: int | None = None,
                epochs: int = 4, seed: int = 0) -> DataFrame:
    """The drawn rows of ``documents`` with the columns [*documents, mix_leaf, mix_epoch,
    mix_tokens], one row for each epoch in which a document is drawn.

    ``levels`` names the levels of the tree from the top and how each is computed from a
    row; a NULL counts as a value of its own. ``weights`` gives, for a level, the weight
    of each of its values; a level without an entry weighs all values alike, and a value
    without one weighs as the lightest above 0. A weight of 0 leaves a value out; if nothing
    is left, no document is drawn. ``budget`` is the number of words to draw (all there are,
    if None); no document is drawn more than ``epochs`` times.

    A leaf's draw ends with the last document that lies at least half within its budget. Texts that
    are NULL or empty have no words: they are drawn in whole epochs, and wherever they
    fall before the end in the last. Repeated rows are drawn together. Columns of
    ``documents`` with a name of the three added ones are replaced.
    """
    added = ["mix_leaf", "mix_epoch", "mix_tokens"]
    documents = documents.drop(*added)
    names = list(levels)
    leaf = F.to_json(F.struct(*[levels[n].cast("string").alias(n) for n in names]))
    slim = documents.select(leaf.alias("leaf"), F.col(id_col).alias("id"), word_count(text_col).alias("words"))
    slim = stored(slim, "mix_sizes")

    parsed = F.from_json("leaf", ", ".join(f"`{n}` string" for n in names))
    leaves = slim.groupBy("leaf").agg(F.sum("words").alias("tokens"))
    # Levels are numbered, as their names could be those of other columns.
    numbered = {n: f"level{i}" for i, n in enumerate(names)}
    leaves = leaves.select(*[parsed[n].alias(level) for n, level in numbered.items()], "tokens")
    if budget is None:
        budget = leaves.agg(F.sum("tokens")).first()[0] or 0
    by_number = {numbered[n]: w for n, w in (weights or {}).items() if n in numbered}
    budgets = leaf_budgets(leaves, list(numbered.values()), budget, by_number, epochs).select(
        F.to_json(F.struct(*[F.col(level).alias(n) for n, level in numbered.items()])).alias("leaf"), "tokens", "budget")
    budgets = stored(budgets.select(
        "leaf", F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(1)
        .cast("int").alias("whole"), "tokens", "budget"
    ).withColumn("rest", F.greatest(F.lit(0.0), F.col("budget") - F.col("whole") * F.col("tokens"))), "mix_budgets")

    # The last epoch's order is a hash; find the hash at which each leaf's budget ends.
    place = F.xxhash64(F.lit(seed), "whole", "id")
    ordered = slim.join(budgets.where("rest >= 1").select("leaf", "whole", "rest"), "leaf").select(
        "leaf", "rest", "words", place.alias("place"))
    part = F.floor((F.col("place") / F.lit(float(1 << 63)) + 1) * (SLICES / 2)).cast("int")
    ordered = ordered.withColumn("part", part)
    in_order = Window.partitionBy("leaf").orderBy("part")
    sums = ordered.groupBy("leaf", "part").agg(F.sum("words").alias("words"), F.max("place").alias("top"))
    last = sums.withColumn("done", F.sum("words").over(in_order) - F.col("words")).withColumn(
        "earlier", F.lag("top").over(in_order))
    ends = stored(last.join(budgets.select("leaf", "rest"), "leaf").where(
        "done < rest and done + words >= rest").select("leaf", "part", "done", "earlier"), "mix_ends")
    within = Window.partitionBy("leaf").orderBy("place")
    cut = (
        ordered.join(ends, ["leaf", "part"]).groupBy("leaf", "place", "rest", "done").agg(F.sum("words").alias("words"))
        .withColumn("before", F.col("done") + F.sum("words").over(within) - F.col("words"))
        .where("before + words / 2 < rest").groupBy("leaf").agg(F.max("place").alias("end"))
    )
    # Where that slice takes no document, the draw ends with the last one of the slices before.
    plan = stored(budgets.join(ends.select("leaf", "earlier"), "leaf", "left").join(cut, "leaf", "left").select(
        "leaf", "whole", F.coalesce("end", "earlier").alias("end")), "mix_plan")

    # Only names that ``documents`` can't have are added.
    taken = documents.withColumn("mix_leaf", leaf).join(
        plan.select(F.col("leaf").alias("mix_leaf"), F.struct("whole", "end").alias("mix_epoch")), "mix_leaf")
    whole, end = F.col("mix_epoch.whole"), F.col("mix_epoch.end")
    more = F.coalesce(F.xxhash64(F.lit(seed), whole, F.col(id_col)) <= end, F.lit(False)).cast("int")
    drawn = F.explode(F.slice(F.sequence(F.lit(0), whole), F.lit(1), whole + more))
    return taken.withColumn("mix_epoch", drawn).withColumn("mix_tokens", word_count(text_col)).select(
        *documents.columns, *added)
