"""Reusable DataFrame operators, independent of the broadcast data model."""

from streamstar.operators.best_row import best_row
from streamstar.operators.checks import not_null_counts, orphan_keys, primary_key_violations
from streamstar.operators.fuzzy import edit_distance_join, segment_join, target_segments
from streamstar.operators.upsert import insert_ignore, upsert_columns, upsert_replace
from streamstar.operators.versioned import TableStore

__all__ = [
    "best_row", "not_null_counts", "orphan_keys", "primary_key_violations",
    "edit_distance_join", "segment_join", "target_segments", "insert_ignore", "upsert_columns", "upsert_replace",
    "TableStore",
]
