"""Versioned tables on a shared folder.

Parquet cannot be overwritten while a plan reads it, and a reader must never
see half a table. Each write therefore goes to a new version folder
``<root>/<table>/v-<id>``, and readers find the current version of every table
in a manifest. Publishing writes a new manifest ``<root>/_manifest/seq=<n>``
(the full table-to-version mapping) with one small job; the highest sequence
number wins. Several tables published together switch together, a failed or
unpublished write leaves readers on the previous versions, and candidate
versions can be written unpublished and published after they pass checks.

The store assumes one writer at a time. It caches the manifest it last read
or wrote, so resolving a table costs no Spark job; ``refresh`` rereads it.

A table that only gains rows can be extended: a version may name several
folders, so the new rows alone are written and appear when they are published.

Append-only tables (staging, quarantine) are not versioned: ``append`` adds
files to ``<root>/<table>/rows`` through Spark's commit protocol, so a failed
append adds nothing.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class TableStore:
    """A folder of versioned Parquet tables with one manifest."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._versions: dict[str, str] | None = None
        self._seq = -1
        self._schemas: dict[str, object] = {}

    # -- manifest ------------------------------------------------------------------
    def refresh(self) -> dict[str, str]:
        try:
            rows = (self.spark.read.text(f"{self.root}/_manifest")
                    .select("seq", "value").collect())
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
                raise
            rows = []
        self._seq = max((r.seq for r in rows), default=-1)
        self._versions = dict(r.value.split("\t", 1) for r in rows if r.seq == self._seq)
        return self._versions

    def versions(self) -> dict[str, str]:
        return dict(self._versions if self._versions is not None else self.refresh())

    def current_version(self, table: str) -> str | None:
        return self.versions().get(table)

    def exists(self, table: str) -> bool:
        return self.current_version(table) is not None

    def publish_many(self, versions: dict[str, str]) -> None:
        """Point readers of several tables at new versions, all at once."""
        mapping = {**self.versions(), **versions}
        seq = self._seq + 1
        lines = self.spark.createDataFrame([(f"{t}\t{v}",) for t, v in sorted(mapping.items())],
                                           "value string")
        # A folder for this sequence number can only hold leftovers of a write
        # that never committed (committed ones are counted in ``_seq``).
        lines.coalesce(1).write.mode("overwrite").text(f"{self.root}/_manifest/seq={seq}")
        self._versions, self._seq = mapping, seq

    def publish(self, table: str, version: str) -> None:
        self.publish_many({table: version})

    @staticmethod
    def new_version() -> str:
        """Name of a version that no table has yet."""
        return f"v-{uuid.uuid4().hex[:16]}"

    # -- tables --------------------------------------------------------------------
    def path(self, table: str, version: str | None = None) -> str:
        version = version or self.current_version(table)
        if version is None:
            raise FileNotFoundError(f"table {table!r} has no published version under {self.root}")
        return f"{self.root}/{table}/{version}"

    def read(self, table: str, version: str | None = None) -> DataFrame:
        paths = [self.path(table, part) for part in (version or self.current_version(table) or "").split(",")]
        schema = self._schemas.get(paths[0])
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(*paths)

    def write(self, table: str, df: DataFrame, publish: bool = True,
              partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new version; publish it unless told not to."""
        version = self.new_version()
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        path = f"{self.root}/{table}/{version}"
        writer.parquet(path)
        if not partition_by:
            self._schemas[path] = df.schema
        if publish:
            self.publish(table, version)
        return version

    def extend(self, table: str, base: str | None, df: DataFrame) -> str:
        """Write ``df`` as more rows of version ``base``; returns the longer, unpublished version."""
        more = self.write(table, df, publish=False)
        return f"{base},{more}" if base else more

    def append(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        """Append rows to an append-only table."""
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/{table}/rows")

    def replace_parts(self, table: str, df: DataFrame, part: str) -> None:
        """Write the parts of an append-only table that ``df`` holds, one folder for each
        value of ``part``; writing the same part again replaces it and leaves the others."""
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part)
         .parquet(f"{self.root}/{table}/rows"))

    def read_appended(self, table: str) -> DataFrame | None:
        """The rows of an append-only table, or None before the first append."""
        try:
            return self.spark.read.parquet(f"{self.root}/{table}/rows")
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise

