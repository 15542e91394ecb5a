"""DataFrame -> DataFrame operators; all compose with ``DataFrame.transform``."""

from recordkit.operators.aggregates import (
    numeric_mean,
    score_stats,
    sorted_values_per_group,
    truncated_mean,
    word_count,
)
from recordkit.operators.effects import adjusted_means
from recordkit.operators.graphs import connected_components
from recordkit.operators.history import as_of, last_of_each_day, merged_periods, timelines
from recordkit.operators.joins import anti_join, distinct_keys, semi_join
from recordkit.operators.ordering import (
    secondary_sort,
    shard_by_key,
    with_shard_positions,
    write_sharded_lines,
)
from recordkit.operators.projection import project_fields
from recordkit.operators.ranking import (
    bottom_n_per_group,
    places_within_groups,
    rank_within_groups,
    top_n_per_group,
)
from recordkit.operators.similar import one_edit_apart
from recordkit.operators.tokens import explode_tokens, filter_numeric_tokens
from recordkit.operators.validation import filter_well_formed, malformed_rows, reject_reason

__all__ = [
    "adjusted_means",
    "as_of",
    "bottom_n_per_group",
    "anti_join",
    "connected_components",
    "distinct_keys",
    "filter_numeric_tokens",
    "filter_well_formed",
    "last_of_each_day",
    "malformed_rows",
    "merged_periods",
    "numeric_mean",
    "one_edit_apart",
    "places_within_groups",
    "project_fields",
    "rank_within_groups",
    "reject_reason",
    "score_stats",
    "secondary_sort",
    "semi_join",
    "shard_by_key",
    "sorted_values_per_group",
    "timelines",
    "top_n_per_group",
    "truncated_mean",
    "with_shard_positions",
    "write_sharded_lines",
]
