"""The batch load, its checks, the audited publish and the monthly marts.

``load_warehouse`` stages the history and builds the three dimensions from
it, then the fact from the written games table, and finally checks keys,
required columns and foreign keys, raising if any fails. Every table is
written as a new version (see ``TableStore``), so rerunning the load on the
same input rewrites identical tables.

``audit_and_publish`` writes the same four tables as unpublished candidate
versions beside the live ones, runs the checks on the candidates and points
readers at them only when no check fails.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from streamstar import schemas
from streamstar.operators import TableStore, not_null_counts, orphan_keys, primary_key_violations
from streamstar.plans.enrichment import build_games_from_catalog
from streamstar.plans.reports import monthly_broadcaster_views, monthly_game_streams
from streamstar.plans.warehouse import build_broadcasters, build_streams, build_time

TABLES = ["broadcasters", "time", "games", "streams"]


class LoadCheckError(RuntimeError):
    """A warehouse table failed a key, NOT NULL or foreign-key check."""


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def primary_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([primary_key_violations(tables[t], schemas.KEYS[t], t) for t in TABLES])


def not_null_report(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([not_null_counts(tables[t], t, schemas.REQUIRED[t]) for t in TABLES])


def foreign_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for column, dim in schemas.FACT_REFERENCES.items():
        orphans = orphan_keys(tables["streams"].select("stream_id", column), tables[dim], column)
        frames.append(orphans.select(F.lit(column).alias("column_name"), "stream_id",
                                     F.col(column).cast("string").alias("key_text")))
    return _union(frames)


def check_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per failed check: (table_name, check_name, column_name, n_violations)."""
    pk = _union([
        primary_key_violations(tables[t], schemas.KEYS[t], t)
        .groupBy("table_name").agg(F.sum("n_rows").cast("bigint").alias("n_violations"))
        .select("table_name", F.lit("primary_key").alias("check_name"),
                F.lit(schemas.KEYS[t]).alias("column_name"), "n_violations")
        for t in TABLES])
    nn = (not_null_report(tables).where(F.col("n_null") > 0)
          .select("table_name", F.lit("not_null").alias("check_name"), "column_name",
                  F.col("n_null").alias("n_violations")))
    # Streams are counted by key first, so that each key is looked up once.
    orphans = {column: orphan_keys(tables["streams"].groupBy(column).count(), tables[dim], column)
               for column, dim in schemas.FACT_REFERENCES.items()}
    fk = _union([
        keys.agg(F.sum("count").alias("n_violations")).where("n_violations > 0")
        .select(F.lit("streams").alias("table_name"), F.lit("foreign_key").alias("check_name"),
                F.lit(column).alias("column_name"), "n_violations")
        for column, keys in orphans.items()])
    return pk.unionByName(nn).unionByName(fk)


def run_concurrently(tasks: dict[str, callable]) -> dict[str, object]:
    """Run independent Spark actions from several driver threads at once.

    Spark schedules jobs submitted from different threads side by side, so
    small independent writes overlap instead of queueing behind each other.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}


def init_warehouse(store: TableStore) -> dict[str, str]:
    """Create the staging table and the four warehouse tables, empty and typed.

    A reset means a new store root: nothing is ever deleted in place.
    """
    spark = store.spark
    staging_schema = StructType([*schemas.STAGING.fields, StructField("batch_day", DateType()),
                                 StructField("source_file", StringType())])
    empty = {"staging": staging_schema, "broadcasters": schemas.BROADCASTERS,
             "time": schemas.TIME, "games": schemas.GAMES, "streams": schemas.STREAMS}
    versions = {name: store.write(name, spark.createDataFrame([], schema), publish=False)
                for name, schema in empty.items()}
    store.publish_many(versions)
    return versions


def register_views(store: TableStore, prefix: str = "") -> list[str]:
    """Temporary views over the published tables, for ad-hoc ``spark.sql``."""
    names = []
    for table in store.versions():
        if table.startswith("_"):
            continue
        store.read(table).createOrReplaceTempView(prefix + table)
        names.append(prefix + table)
    return names


def write_tables(store: TableStore, staging: DataFrame, catalog: DataFrame,
                 publish: bool = True, extra: dict[str, callable] | None = None) -> dict[str, str]:
    """Write broadcasters, time and games, then streams from the written games.

    The three dimensions are independent and are written concurrently; the
    fact is written after all of them. ``extra`` adds more independent writes
    to the first step. Returns the version written for each table.
    """
    versions = run_concurrently({
        "broadcasters": lambda: store.write("broadcasters", build_broadcasters(staging), publish=False),
        "time": lambda: store.write("time", build_time(staging), publish=False),
        "games": lambda: store.write("games", build_games_from_catalog(staging, catalog), publish=False),
        **(extra or {}),
    })
    versions = {name: version for name, version in versions.items() if version is not None}
    games = store.read("games", versions["games"])
    versions["streams"] = store.write("streams", build_streams(staging, games), publish=False)
    if publish:
        store.publish_many(versions)
    return versions


def read_tables(store: TableStore, versions: dict[str, str] | None = None) -> dict[str, DataFrame]:
    versions = versions or {}
    return {t: store.read(t, versions.get(t)) for t in TABLES}


def _file_fingerprints(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Row count and order-free checksum of every delivered file."""
    return rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).alias("checksum"))


def stage_new_rows(store: TableStore, history: DataFrame) -> None:
    """Append to the append-only staging table the rows that it lacks.

    Files whose rows are all staged are told by a fingerprint and left out, so
    rerunning a load appends nothing and a later load compares only files that
    are new or have grown.
    """
    staged = store.read_appended("staging")
    new_rows, by_day = history, False
    if staged is not None:
        columns = history.columns
        staged = staged.select(*columns)
        changed = (_file_fingerprints(history, columns).exceptAll(_file_fingerprints(staged, columns))
                   .select(F.col("source_file").alias("_file")))
        of_changed = lambda rows: rows.join(changed, F.col("source_file").eqNullSafe(F.col("_file")), "left_semi")
        new_rows = of_changed(history).exceptAll(of_changed(staged))
        by_day = any("/batch_day=" in path for path in staged.inputFiles())
    # A folder for each day would mean sorting all rows on disk first. A table
    # that already has such folders keeps them.
    store.append("staging", new_rows.select(*history.columns), partition_by=["batch_day"] if by_day else None)


def load_warehouse(store: TableStore, history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stage ``history``, load the four tables and check them.

    ``history`` is the whole staging history (every delivered row so far).
    Returns (table_name, n_rows) per table. Raises ``LoadCheckError`` when a
    check fails; readers then keep seeing the tables of the last good load.
    """
    # Staging then holds exactly the rows of ``history``; the dimensions are
    # built from ``history`` itself while the new files are staged, instead of
    # re-reading the staged copy.
    versions = write_tables(store, history, catalog, publish=False, extra={
        "staging": lambda: stage_new_rows(store, history)})
    tables = read_tables(store, versions)
    failures = check_summary(tables).collect()
    if failures:
        raise LoadCheckError("warehouse checks failed: " + "; ".join(
            f"{r.table_name}.{r.column_name} {r.check_name} x{r.n_violations}" for r in failures))
    store.publish_many(versions)
    return _union([tables[t].agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
                   .select(F.lit(t).alias("table_name"), "n_rows") for t in TABLES])


def audit_and_publish(store: TableStore, staging: DataFrame, catalog: DataFrame) -> DataFrame:
    """Write candidates unpublished, check them, publish only when clean.

    Returns the failed checks (empty when the candidates were published).
    """
    versions = write_tables(store, staging, catalog, publish=False)
    candidates = read_tables(store, versions)
    store.write("audit", check_summary(candidates))
    failures = store.read("audit")
    if failures.limit(1).count() == 0:
        store.publish_many(versions)
    return failures


MART_COLUMNS = ["mart", "name", "year", "month", "value"]


def marts(tables: dict[str, DataFrame]) -> DataFrame:
    """Both monthly summaries in one frame: (mart, name, year, month, value)."""
    views = monthly_broadcaster_views(tables["streams"], tables["broadcasters"])
    streams = monthly_game_streams(tables["streams"], tables["games"])
    return (views.withColumn("mart", F.lit("broadcaster_views")).select(*MART_COLUMNS)
            .unionByName(streams.withColumn("mart", F.lit("game_streams")).select(*MART_COLUMNS)))


def touched_months_of(streams: DataFrame) -> DataFrame:
    """(year, month) in which each of the streams started."""
    return streams.select(F.year("time_id").cast("int").alias("year"), F.month("time_id").cast("int").alias("month"))


def touched_months(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """(year, month) whose mart rows may differ between two warehouse states.

    A month is touched when a stream in it was added, removed or changed, or
    when the name of its broadcaster or the title of its game changed.
    """
    changed = (new["streams"].exceptAll(old["streams"])
               .unionByName(old["streams"].exceptAll(new["streams"])))
    renamed = (new["broadcasters"].select("broadcaster_id", "broadcaster_name")
               .exceptAll(old["broadcasters"].select("broadcaster_id", "broadcaster_name"))
               .select("broadcaster_id"))
    retitled = (new["games"].select("game_id", "game_title")
                .exceptAll(old["games"].select("game_id", "game_title")).select("game_id"))
    by_name = new["streams"].join(renamed, "broadcaster_id", "left_semi")
    by_title = new["streams"].join(retitled, "game_id", "left_semi")
    months = touched_months_of
    return months(changed).unionByName(months(by_name)).unionByName(months(by_title)).distinct()


def write_marts(spark, path: str, rows: DataFrame) -> None:
    """Overwrite only the (mart, year, month) partitions present in ``rows``."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("mart", "year", "month").parquet(path))


def refresh_marts(spark, path: str, old: dict[str, DataFrame] | None,
                  new: dict[str, DataFrame]) -> None:
    """Bring the marts at ``path`` in step with ``new``.

    Without ``old`` the marts are written in full; otherwise only the touched
    months are recomputed and their partitions rewritten. A touched month that
    no stream starts in any more gets one row without a name, which
    ``read_marts`` leaves out: dynamic overwrite cannot empty a partition.
    """
    rows = marts(new)
    if old is not None:
        months = touched_months(old, new)
        rows = rows.join(months, ["year", "month"], "left_semi")
        kinds = F.explode(F.array(F.lit("broadcaster_views"), F.lit("game_streams")))
        emptied = (months.where("year IS NOT NULL").select(kinds.alias("mart"), "year", "month")
                   .join(rows, ["mart", "year", "month"], "left_anti"))
        rows = rows.unionByName(emptied, allowMissingColumns=True)
    write_marts(spark, path, rows)


def read_marts(spark, path: str) -> DataFrame:
    """(mart, name, year, month, value) of all months that have streams."""
    return spark.read.parquet(path).where("name IS NOT NULL").select("mart", "name", "year", "month", "value")
