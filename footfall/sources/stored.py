"""Versioned tables for job results that must stay consistent if a job fails mid-write.

Each update is a regular Spark write to a new ``version=N`` directory, committed by a small
manifest that lists the table's active directories. Readers use the latest manifest, so uncommitted
versions are invisible and an update can read the table it replaces. Data is never overwritten or
deleted; ``superseded_folders`` lists the directories that a retention job can remove. A pointer
file lets readers avoid listing all versions. Concurrent writers are not supported.
"""

import json
from collections.abc import Callable, Container, Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.sources.files import HadoopPath
from footfall.sources.tables import create_local_df
from footfall.sources.text import read_tsv, write_tsv

_MANIFEST = "_manifest.json"
_VERSION_POINTER = "_current"
_VERSION = "version"
_BUCKET = "bucket"
_MAJOR_COMPACTION_RATIO = 0.25

DELETED = "deleted"

# Maps a table's hash bucket count, fixed at creation, to an expression for each row's bucket ID.
Bucketing = Callable[[int], Column]


def bucket_by_hash(*columns: str) -> Bucketing:
    """Bucket by a hash of key columns, with one bucket per shuffle partition at table creation."""
    return lambda num_buckets: F.pmod(F.xxhash64(*columns), F.lit(num_buckets)).cast(
        "int"
    )


def bucket_by_day(column: str) -> Bucketing:
    """Bucket by the date of a key column, expressed as days since the Unix epoch."""
    return lambda _: F.unix_date(F.col(column).cast("date"))


def _version_dir_name(number: int) -> str:
    return f"{_VERSION}={number:09d}"


def _parse_partition_number(folder: str) -> int:
    return int(folder.rpartition("=")[2])


@dataclass(frozen=True)
class _Manifest:
    schema: dict[str, Any]
    folders: list[str]
    properties: dict[str, Any]
    # For bucketed tables: the hash bucket count and the bucket IDs in each version directory.
    hash_buckets: int = 0
    buckets: dict[str, list[int]] | None = None


class _StoredTable:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._manifest() is not None

    def properties(self) -> dict[str, Any]:
        """Return the properties of the latest commit, or an empty dict for a new table."""
        manifest = self._manifest()
        return manifest.properties if manifest else {}

    def superseded_folders(self) -> list[str]:
        """List older version directories, committed or not, that are no longer referenced."""
        if not self.exists():
            return []
        cutoff = min(
            self._current_version(), self._pointer() or self._current_version()
        )
        active = {folder.split("/")[0] for folder in self._required_manifest().folders}
        superseded = (
            name for name in self._versions() if name < cutoff and name not in active
        )
        return [f"{self.path}/{name}" for name in superseded]

    def _file(self, *parts: str) -> HadoopPath:
        return HadoopPath(self.spark, "/".join([self.path, *parts]))

    def _versions(self) -> list[str]:
        return sorted(
            name for name in self._file().children() if name.startswith(f"{_VERSION}=")
        )

    def _pointer(self) -> str | None:
        """Read the possibly stale version pointer; return None if it is missing or incomplete."""
        pointer = self._file(_VERSION_POINTER)
        try:
            text = pointer.read_text() if pointer.exists() else ""
        except Py4JJavaError:
            return None
        return text.removesuffix("\n") if text.endswith("\n") else None

    def _latest_versions(self) -> list[str]:
        """List version directories from the pointer onward, or all if there is no valid pointer."""
        if not (pointer := self._pointer()):
            return self._versions()
        versions = [pointer]
        while self._file(
            next_version := _version_dir_name(_parse_partition_number(versions[-1]) + 1)
        ).exists():
            versions.append(next_version)
        return versions

    def _current_version(self) -> str | None:
        newest_first = reversed(self._latest_versions())
        return next(
            (name for name in newest_first if self._file(name, _MANIFEST).exists()),
            None,
        )

    def _new_version(self) -> str:
        return _version_dir_name(
            max(map(_parse_partition_number, self._latest_versions()), default=0) + 1
        )

    def _manifest(self) -> _Manifest | None:
        version = self._current_version()
        if version is None:
            return None
        return _Manifest(**json.loads(self._file(version, _MANIFEST).read_text()))

    def _required_manifest(self) -> _Manifest:
        manifest = self._manifest()
        if manifest is None:
            raise FileNotFoundError(f"no completed version in {self.path}")
        return manifest

    def _commit(self, version: str, manifest: _Manifest) -> None:
        self._file(version, _MANIFEST).publish_text(json.dumps(asdict(manifest)))
        self._file(_VERSION_POINTER).update_text(f"{version}\n")

    def _scan(self, manifest: _Manifest, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        if not folders:
            return create_local_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))


class SnapshotTable(_StoredTable):
    """A Parquet table that is fully replaced on each update."""

    def replace(self, df: DataFrame, **properties: Any) -> None:
        """Replace the table contents with ``df`` and store ``properties`` in the manifest."""
        version = self._new_version()
        df.write.parquet(f"{self.path}/{version}")
        self._commit(version, _Manifest(df.schema.jsonValue(), [version], properties))

    def read(self) -> DataFrame:
        """Read the latest committed snapshot."""
        manifest = self._required_manifest()
        return self._scan(manifest, manifest.folders).drop(_VERSION)


class TextReport(_StoredTable):
    """A versioned TSV report."""

    def replace(self, df: DataFrame, **properties: Any) -> None:
        """Publish ``df`` as the current report and store ``properties`` in the manifest."""
        version = self._new_version()
        write_tsv(df, f"{self.path}/{version}")
        self._commit(version, _Manifest(df.schema.jsonValue(), [version], properties))

    def read(self) -> DataFrame:
        """Read the latest committed version of the report."""
        manifest = self._required_manifest()
        folder = f"{self.path}/{manifest.folders[0]}"
        return read_tsv(self.spark, folder, StructType.fromJson(manifest.schema))


class DatePartitionedTable(_StoredTable):
    """A Parquet table partitioned by ``view_date`` and updated by replacing partitions."""

    def complete_dates(self) -> set[date]:
        """Return the loaded dates, including those that produced no rows."""
        return {date.fromisoformat(day) for day in self.properties().get("dates", [])}

    def replace(self, df: DataFrame) -> None:
        """Replace the entire table with ``df``."""
        self._write(df, kept_folders=[], complete=set())

    def replace_dates(self, df: DataFrame, dates: Iterable[date]) -> None:
        """Replace the partitions for ``dates`` with ``df``, which must contain only those dates."""
        dates = set(dates)
        manifest = self._manifest()
        folders = manifest.folders if manifest else []
        retained_folders = [
            folder for folder in folders if self._date_of(folder) not in dates
        ]
        self._write(df, retained_folders, self.complete_dates() | dates)

    def read(self) -> DataFrame:
        """Read the table. Filters on ``view_date`` use partition pruning."""
        manifest = self._required_manifest()
        columns = StructType.fromJson(manifest.schema).names
        return self._scan(manifest, manifest.folders).select(*columns)

    @staticmethod
    def _date_of(folder: str) -> date:
        return date.fromisoformat(folder.rpartition("=")[2])

    def _write(
        self, df: DataFrame, kept_folders: list[str], complete: set[date]
    ) -> None:
        version = self._new_version()
        # Rebalance to write fewer, evenly sized files and split skewed dates across tasks.
        rebalanced_df = df.hint("rebalance", "view_date")
        rebalanced_df.write.partitionBy("view_date").parquet(f"{self.path}/{version}")
        names = self._file(version).children()
        new_folders = [
            f"{version}/{name}" for name in names if name.startswith("view_date=")
        ]
        dates = sorted(
            day.isoformat() for day in complete | set(map(self._date_of, new_folders))
        )
        folders = sorted(kept_folders + new_folders)
        self._commit(
            version, _Manifest(df.schema.jsonValue(), folders, {"dates": dates})
        )


class KeyedTable(_StoredTable):
    """A merge-on-read Parquet table with one row per key. Upserts write only the changed rows.

    Reads merge these deltas with the base. Once ``max_updates`` deltas accumulate, they are
    compacted into one, or into a new base if they are large enough to justify the rewrite. With
    ``bucketing``, each version is partitioned by bucket so readers scan only the buckets they need.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        bucketing: Bucketing | None = None,
        max_updates: int = 16,
    ) -> None:
        super().__init__(spark, path)
        self.key = list(key)
        self.max_updates = max_updates
        self._bucketing = bucketing

    def upsert(self, df: DataFrame, **properties: Any) -> None:
        """Upsert one row per key and delete the keys whose ``deleted`` flag is true."""
        if DELETED not in df.columns:
            df = df.withColumn(DELETED, F.lit(False))
        manifest = replace(
            self._manifest() or self._first_manifest(), properties=properties
        )
        self._append(df, manifest, manifest.folders)
        if len(manifest.folders) >= self.max_updates:
            self._fold()

    def buckets_of(self, df: DataFrame) -> set[int]:
        """Return the bucket IDs for the keys in ``df``."""
        bucket_col = self._bucketing(self._required_manifest().hash_buckets or 1)
        return set(df.agg(F.collect_set(bucket_col)).first()[0])

    def read(self, buckets: Container[int] | None = None) -> DataFrame:
        """Read the current row per key. If ``buckets`` is given, other buckets may be pruned."""
        manifest = self._required_manifest()
        base, *deltas = manifest.folders
        df = self._scan_buckets(manifest, [base], buckets)
        if deltas:
            delta_df = self._scan_buckets(manifest, deltas, buckets)
            unchanged_df = df.join(delta_df.select(*self.key), self.key, "left_anti")
            df = self._newest(delta_df).unionByName(unchanged_df)
        return df.filter(~F.col(DELETED)).drop(DELETED, _VERSION)

    def _first_manifest(self) -> _Manifest:
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return _Manifest({}, [], {}, num_partitions, {} if self._bucketing else None)

    def _scan_buckets(
        self,
        manifest: _Manifest,
        versions: list[str],
        buckets: Container[int] | None = None,
    ) -> DataFrame:
        if manifest.buckets is None:
            return self._scan(manifest, versions)
        folders = [
            f"{version}/{_BUCKET}={bucket}"
            for version in versions
            for bucket in manifest.buckets[version]
            if buckets is None or bucket in buckets
        ]
        df = self._scan(manifest, folders).drop(_BUCKET)
        return df if folders else df.withColumn(_VERSION, F.lit(0))

    def _newest(self, df: DataFrame) -> DataFrame:
        row_num = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc(_VERSION))
        )
        return df.withColumn("_age", row_num).filter("_age = 1").drop("_age")

    def _fold(self) -> None:
        manifest = self._required_manifest()
        base, *deltas = manifest.folders
        delta_bytes = sum(self._file(folder).size_bytes() for folder in deltas)
        if delta_bytes > _MAJOR_COMPACTION_RATIO * self._file(base).size_bytes():
            self._append(self.read().withColumn(DELETED, F.lit(False)), manifest, [])
        else:
            compacted_df = self._newest(self._scan_buckets(manifest, deltas)).drop(
                _VERSION
            )
            self._append(compacted_df, manifest, [base])

    def _append(
        self, df: DataFrame, manifest: _Manifest, retained_folders: list[str]
    ) -> None:
        version = self._new_version()
        new_manifest = replace(
            manifest, schema=df.schema.jsonValue(), folders=[*retained_folders, version]
        )
        if manifest.buckets is None:
            df.write.parquet(f"{self.path}/{version}")
        else:
            bucketed_df = df.withColumn(_BUCKET, self._bucketing(manifest.hash_buckets))
            sorted_df = bucketed_df.hint("rebalance", _BUCKET).sortWithinPartitions(
                _BUCKET, *self.key
            )
            sorted_df.write.partitionBy(_BUCKET).parquet(f"{self.path}/{version}")
            names = (
                name
                for name in self._file(version).children()
                if name.startswith(_BUCKET)
            )
            buckets = {folder: manifest.buckets[folder] for folder in retained_folders}
            new_manifest = replace(
                new_manifest,
                buckets=buckets
                | {version: sorted(map(_parse_partition_number, names))},
            )
        self._commit(version, new_manifest)
