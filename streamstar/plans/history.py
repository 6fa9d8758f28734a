"""A warehouse that can give back a faulty delivery.

The best row of a stream or a channel cannot be undone: once a better row has
replaced another, the other is gone. ``DeliveryHistory`` therefore also keeps,
for every delivery day, the day's own best row of each stream and channel, its
titles and its start times. Picking the best row is associative, so the
warehouse follows from these daily tables alone, and adding a day or taking
one out means ranking again only the streams and channels that the day has.

The daily tables have one folder for each load and day. Which folders count is
a small published table, ``deliveries``. A change writes new versions of the
tables beside the old ones, checks them, and publishes them with the new list
of deliveries at once: readers never see half a change, and a run that fails
can simply be repeated. Withdrawn rows are no longer read but stay on disk, and
a corrected delivery of the same day is loaded like any other.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamstar.operators import TableStore, best_row
from streamstar.plans.enrichment import games_from_title_pairs, title_hits, usable_title_rows
from streamstar.plans.load import TABLES, LoadCheckError, check_summary, read_tables, run_concurrently
from streamstar.plans.warehouse import (BEST_BROADCASTER_COLUMNS, BEST_STREAM_COLUMNS,
                                        broadcaster_candidates, broadcaster_order, clean_broadcasters,
                                        parsed_times, qualifying_stream_rows, stream_order,
                                        streams_from_best_rows, time_rows, title_game_ids)

HIT_COLUMNS = ["game_title", "id", "slug", "released", "rating", "ratings_count"]
CHANGE_COLUMNS = ["stream_id", "change", "views_before", "views_after", "game_id_before", "game_id_after"]


def stream_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Streams removed, added or changed in any column, with views and game on both sides."""
    columns = F.struct(*[c for c in before.columns if c != "stream_id"])
    old, new = before.select("stream_id", columns.alias("old")), after.select("stream_id", columns.alias("new"))
    change = F.when(F.col("new").isNull(), "removed").when(F.col("old").isNull(), "added").otherwise("changed")
    return (old.join(new, "stream_id", "full").where(~F.col("old").eqNullSafe(F.col("new")))
            .withColumn("change", change)
            .select("stream_id", "change", *[F.col(f"{side}.{c}").alias(f"{c}_{when}") for c in ("views", "game_id")
                                             for side, when in (("old", "before"), ("new", "after"))]))


class DeliveryHistory:
    """Warehouse tables in ``store`` that follow from daily tables beside them.

    ``catalog`` stays the same for the life of the store.
    """

    def __init__(self, store: TableStore, catalog: DataFrame):
        self.store = store
        self.catalog = catalog

    def tables(self) -> dict[str, DataFrame]:
        return read_tables(self.store)

    def deliveries(self) -> dict[str, dt.date | None]:
        """Folder and delivery day of everything that counts, a few for each day."""
        if not self.store.exists("deliveries"):
            return {}
        return {r.delivery: r.batch_day for r in self.store.read("deliveries").collect()}

    def _daily(self, table: str, deliveries: Iterable[str]) -> DataFrame:
        """Rows of a daily table; only the folders of ``deliveries`` are read."""
        return self.store.read_appended(table).where(F.col("delivery").isin(list(deliveries)))

    def staging(self) -> DataFrame:
        """All staged rows but those of withdrawn days."""
        return self._daily("staging", self.deliveries()).drop("delivery")

    # -- changes -------------------------------------------------------------------------
    def load(self, rows: DataFrame, name: str | None = None) -> DataFrame | None:
        """Stage ``rows`` of any number of delivery days and bring all tables up to date.

        A load repeated under the same ``name`` replaces its own rows. Returns the
        streams that changed, or None if there are no rows.
        """
        name = name or uuid.uuid4().hex[:12]
        rows = rows.withColumn("delivery", F.concat(F.lit(f"{name}_"), F.coalesce(F.col("batch_day").cast("string"), F.lit("none"))))
        new = {r.delivery: r.batch_day for r in rows.select("delivery", "batch_day").distinct().collect()}
        if not new:
            return None
        frames = {
            "staging": rows,
            "daily_streams": best_row(qualifying_stream_rows(rows, "delivery"), ["stream_id", "delivery"], stream_order()),
            "daily_broadcasters": best_row(broadcaster_candidates(rows, "delivery"), ["broadcaster_id", "delivery"],
                                           broadcaster_order()),
            "daily_titles": usable_title_rows(rows).select("game_title", "delivery").distinct(),
            "daily_times": parsed_times(rows, "delivery")}
        # Rebalanced: each folder gets few files, and many tasks still write a large day.
        run_concurrently({table: lambda table=table, frame=frame: self.store.replace_parts(
            table, frame.hint("rebalance", "delivery"), "delivery") for table, frame in frames.items()})
        return self._change({**self.deliveries(), **new}, new)

    def withdraw(self, day: dt.date) -> DataFrame:
        """Take all deliveries of ``day`` out, as if they had never come.

        Returns one row for each stream that is removed, changed or added; a day
        that is not there changes nothing.
        """
        now = self.deliveries()
        gone = {name: d for name, d in now.items() if d == day}
        return self._change({name: d for name, d in now.items() if name not in gone}, gone)

    def _change(self, after: dict[str, dt.date | None], changed: dict[str, dt.date | None]) -> DataFrame:
        """Write, check and publish all tables for the deliveries ``after``.

        ``changed`` are the deliveries that were added or taken out; only their
        streams, channels, titles and times are looked at again.
        """
        store, written = self.store, {}

        def old(table: str) -> DataFrame | None:
            return store.read(table) if store.exists(table) else None

        def write(table: str, frame: DataFrame) -> DataFrame:
            written[table] = store.write(table, frame, publish=False)
            return store.read(table, written[table])

        def replaced(table: str, keys: DataFrame, rows: DataFrame) -> DataFrame:
            """The table with the rows of ``keys`` given way to ``rows``."""
            before, key = old(table), keys.columns[0]
            return rows if before is None else before.join(keys, key, "left_anti").unionByName(rows)

        def ranked_again(table: str, daily: str, columns: list[str], order: list) -> tuple[DataFrame, DataFrame]:
            keys = self._daily(daily, changed).select(columns[0]).distinct()
            rows = self._daily(daily, after).join(keys, columns[0], "left_semi").select(*columns)
            return keys, write(table, replaced(table, keys, best_row(rows, columns[:1], order)))

        def channels() -> None:
            _, best = ranked_again("best_broadcaster_rows", "daily_broadcasters", BEST_BROADCASTER_COLUMNS,
                                   broadcaster_order())
            write("broadcasters", clean_broadcasters(best))

        def times() -> None:
            keys = self._daily("daily_times", changed).select("time_id").distinct()
            still = self._daily("daily_times", after).select("time_id").join(keys, "time_id", "left_semi").distinct()
            write("time", replaced("time", keys, time_rows(still)))

        def games() -> DataFrame:
            keys = self._daily("daily_titles", changed).select("game_title").distinct()
            still = self._daily("daily_titles", after).select("game_title").join(keys, "game_title", "left_semi").distinct()
            hits = write("title_hits", replaced("title_hits", keys, title_hits(still, self.catalog).select(*HIT_COLUMNS)))
            return write("games", games_from_title_pairs(hits))

        done = run_concurrently({"channels": channels, "times": times, "games": games, "streams": lambda: ranked_again(
            "best_stream_rows", "daily_streams", BEST_STREAM_COLUMNS, stream_order())})
        keys, best = done["streams"]
        titles = title_game_ids(done["games"])
        before = old("streams")
        if before is None:
            before = store.spark.createDataFrame([], streams_from_best_rows(best, titles).schema)
            touched = best.select("stream_id")
        else:
            # Streams of other days change too when their title wins or loses its game.
            titles_before = title_game_ids(store.read("games"))
            moved = titles.exceptAll(titles_before).unionByName(titles_before.exceptAll(titles)).select("game_title").distinct()
            touched = keys.unionByName(best.join(moved, "game_title", "left_semi").select("stream_id")).distinct()
        touched = write("touched_streams", touched)
        again = streams_from_best_rows(best.join(touched, "stream_id", "left_semi"), titles)
        streams = write("streams", replaced("streams", touched, again))
        write("stream_differences", stream_differences(before.join(touched, "stream_id", "left_semi"),
                                                       streams.join(touched, "stream_id", "left_semi")))
        written["deliveries"] = store.write("deliveries", store.spark.createDataFrame(
            list(after.items()), "delivery string, batch_day date").coalesce(1), publish=False)
        failures = check_summary({table: store.read(table, written[table]) for table in TABLES}).collect()
        if failures:
            raise LoadCheckError("warehouse checks failed: " + "; ".join(
                f"{r.table_name}.{r.column_name} {r.check_name} x{r.n_violations}" for r in failures))
        store.publish_many(written)
        return store.read("stream_differences").select(*CHANGE_COLUMNS)
