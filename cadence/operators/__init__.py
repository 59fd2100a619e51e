"""Generic DataFrame operators: they take column names and know nothing about music."""

from cadence.operators.dedupe import (distinct_rows, first_per_key, insert_ignore, last_per_key,
                                      latest_per_key, upsert_columns, upsert_last_wins)
from cadence.operators.ids import dense_sequence, surrogate_unique
from cadence.operators.joins import bounded_broadcast, first_match_lookup, join_anti, join_on
from cadence.operators.select import (add_partition_columns, filter_non_empty, lookup_by_key,
                                      preview, project_rename, union_batches)
from cadence.operators.transitions import count_transitions

__all__ = [
    "distinct_rows", "first_per_key", "insert_ignore", "last_per_key", "latest_per_key",
    "upsert_columns", "upsert_last_wins", "dense_sequence", "surrogate_unique",
    "bounded_broadcast", "first_match_lookup", "join_anti", "join_on",
    
     "count_transitions",
    "add_partition_columns", "filter_non_empty", "lookup_by_key", "preview", "project_rename",
    "union_batches",
]
