"""A Parquet table with one row per key that supports upserts and concurrent reads.

The table is a directory of numbered versions, each a full snapshot or a delta of changed rows.
Every write goes to a new subdirectory, which is committed only once Spark adds its ``_SUCCESS``
marker. Interrupted writes are therefore never visible, and retrying a version is safe.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from order_insights.functions.cells import any_of
from order_insights.operators.shaping import create_literal_df, union_all
from order_insights.sources import storage
from order_insights.sources.storage import Path, child

# For the same version number, the snapshot directory sorts last and so takes precedence.
_SNAPSHOT, _CHANGES = "snapshot", "changes"
_VERSION_FOLDER_PATTERN = re.compile(
    rf"(\d{{12}})-(?:{_SNAPSHOT}|{_CHANGES})-[0-9a-f]{{32}}"
)

KEEP_VERSIONS = 20

# Maximum keys pushed down to the Parquet reader, and an IN-list size small enough for pushdown.
_PUSHED_KEYS, _KEYS_PER_LIST = 500, 10


class _Version(NamedTuple):
    number: int
    folder: str


@dataclass
class KeyedTable:
    """The single writer of a keyed table. Readers should use ``read_keyed_table``.

    Keys must not be null. A row with a null in any ``required`` column is a tombstone that deletes
    its key.

    Upsert cost is proportional to the changed rows. After ``compact_after`` upserts, the table is
    compacted into a snapshot to keep reads cheap. The last ``keep_versions`` versions stay
    readable. Older directories are deleted if this writer created them;
    ``list_superseded_folders`` lists those left by previous runs.
    """

    spark: SparkSession
    path: Path
    schema: StructType
    keys: Sequence[str]
    required: Sequence[str] = ()
    compact_after: int = 20
    keep_versions: int = KEEP_VERSIONS
    _own: list[tuple[int, storage.ManagedDirectory]] = field(
        default_factory=list, init=False, repr=False
    )

    def last_version(self) -> int | None:
        """Return the latest committed version number, or ``None`` if there is none."""
        versions = _list_versions(self.spark, self.path)
        return versions[0].number if versions else None

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before version ``before`` was written."""
        version_dfs = [
            self._read(version.folder)
            for version in _list_versions(self.spark, self.path, before)
        ]
        *delta_dfs, df = version_dfs or [create_literal_df(self.spark, self.schema)]
        if delta_dfs:
            changes_df = self._newest_per_key(delta_dfs)
            changed_keys_df = union_all(delta_dfs).select(*self.keys)
            # Deltas are usually small, so Spark broadcasts them and avoids shuffling the snapshot.
            df = changes_df.unionByName(
                df.join(changed_keys_df, list(self.keys), "left_anti")
            )
        return df.dropna(subset=list(self.required)) if self.required else df

    def read_matching(
        self, lookup_df: DataFrame, before: int | None = None
    ) -> DataFrame:
        """Like ``read``, but filtered to the keys in ``lookup_df``. Requires a single-column key.

        Files are sorted by key, so predicate pushdown skips most of the table for small key sets.
        """
        [key] = self.keys
        df = self.read(before)
        keys_df = lookup_df.select(key).dropna().distinct()
        values = sorted(row[key] for row in keys_df.take(_PUSHED_KEYS + 1))
        if not 0 < len(values) <= _PUSHED_KEYS:
            return df.join(keys_df, key, "left_semi")
        offsets = range(0, len(values), _KEYS_PER_LIST)
        return df.filter(
            any_of(df[key].isin(values[i : i + _KEYS_PER_LIST]) for i in offsets)
        )

    def upsert(self, version: int, changes_df: DataFrame) -> DataFrame:
        """Upsert ``changes_df``, which must have at most one row per key.

        ``changes_df`` is evaluated exactly once, and its stored copy is returned.
        """
        prior_versions = _list_versions(self.spark, self.path, version)
        stored_df = self._write(
            version, _CHANGES if prior_versions else _SNAPSHOT, changes_df
        )
        if len(prior_versions) >= self.compact_after:
            self.replace(
                version, self.read(before=version + 1).repartitionByRange(*self.keys)
            )
        return stored_df

    def replace(self, version: int, df: DataFrame) -> DataFrame:
        """Replace the table contents with a snapshot of ``df`` and return the stored copy."""
        stored_df = self._write(version, _SNAPSHOT, df)
        self._expire(version - self.keep_versions)
        return stored_df

    def _write(self, version: int, kind: str, df: DataFrame) -> DataFrame:
        folder = storage.ManagedDirectory(
            self.spark, self.path, f"{version:012d}-{kind}"
        )
        self._own.append((version, folder))
        columns = [
            F.col(f.name).cast(f.dataType).alias(f.name, metadata=self._roles(f.name))
            for f in self.schema
        ]
        df = df.select(*columns)
        writer = (df.sortWithinPartitions(*self.keys) if self.keys else df).write.mode(
            "append"
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            folder.path
        )
        return self._read(folder.path)

    def _roles(self, col_name: str) -> dict[str, bool]:
        return {"key": col_name in self.keys, "required": col_name in self.required}

    def _expire(self, min_retained_version: int) -> None:
        if self._own[0][0] < min_retained_version:
            retained = _list_versions(self.spark, self.path, min_retained_version + 1)
            while retained and self._own[0][0] < retained[-1].number:
                self._own.pop(0)[1].remove()

    def _read(self, folder: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(folder)

    def _newest_per_key(self, dfs_newest_first: Sequence[DataFrame]) -> DataFrame:
        if len(dfs_newest_first) == 1:
            return dfs_newest_first[0]
        ranked_dfs = (
            df.withColumn("_age", F.lit(age)) for age, df in enumerate(dfs_newest_first)
        )
        latest_row = F.min_by(F.struct(*self.schema.names), "_age")
        return (
            union_all(ranked_dfs)
            .groupBy(*self.keys)
            .agg(latest_row.alias("_row"))
            .select("_row.*")
        )


def read_keyed_table(spark: SparkSession, path: Path) -> DataFrame:
    """Read the current table at ``path``, taking its key columns from the schema metadata."""
    versions = _list_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"{path} holds no complete version of a table")
    schema = spark.read.parquet(versions[0].folder).schema
    keys, required = (
        [f.name for f in schema if f.metadata.get(role)] for role in ("key", "required")
    )
    return KeyedTable(spark, path, schema, keys, required).read()


def list_superseded_folders(
    spark: SparkSession, path: Path, keep_versions: int = KEEP_VERSIONS
) -> list[str]:
    """List version directories not needed by the current or previous ``keep_versions`` versions.

    They are safe to delete at any time, even while the table is being written.
    """
    current = _list_versions(spark, path)
    retained = current and _list_versions(
        spark, path, current[0].number - keep_versions + 1
    )
    matches = filter(
        None, map(_VERSION_FOLDER_PATTERN.fullmatch, storage.list_entries(spark, path))
    )
    return [
        child(path, match[0])
        for match in matches
        if retained and int(match[1]) < retained[-1].number
    ]


def _list_versions(
    spark: SparkSession, path: Path, before: int | None = None
) -> list[_Version]:
    """List committed versions from newest back to the latest snapshot, one directory each."""
    versions = []
    for name in reversed(storage.list_entries(spark, path)):
        number, _, suffix = name.partition("-")
        if not number.isdigit() or (before is not None and int(number) >= before):
            continue
        if storage.exists(spark, child(path, name, "_SUCCESS")):
            versions.append(_Version(int(number), child(path, name)))
            before = int(number)
            if suffix.startswith(_SNAPSHOT):
                break
    return versions
