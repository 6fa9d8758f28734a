"""Catalog maintenance: folding a change feed into the preloaded catalog.

Per catalog id the change with the latest ``changed_at`` wins; exact repeats
count once, and when different rows share the latest time, the one with more
ratings (NULL last), then the smaller name in byte order, wins. The winner
replaces every column of that id, NULLs included; unknown ids are inserted;
ids without changes stay as they are. Because the winner is chosen by
``changed_at`` and not by arrival, changes arriving out of order cannot undo
a later one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamstar.operators import best_row, upsert_replace

CATALOG_COLUMNS = ["id", "slug", "name", "released", "rating", "ratings_count", "genres", "publishers"]


def latest_changes(changes: DataFrame) -> DataFrame:
    """The winning change of every id."""
    order = [F.desc("changed_at"), F.desc_nulls_last("ratings_count"), F.asc_nulls_last("name")]
    return best_row(changes, ["id"], order).select(*CATALOG_COLUMNS)


def refresh_catalog(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    return upsert_replace(catalog.select(*CATALOG_COLUMNS), latest_changes(changes), "id")
