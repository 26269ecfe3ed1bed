"""A Parquet table with atomic commits."""

import json
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from highstreet.operators.joins import bloom_filter_join
from highstreet.sources.files import (
    exists,
    list_names,
    resolve_hadoop_path,
    read_text,
    write_text,
)
from highstreet.sources.leases import sole_writer

LAYERS_PER_FOLD = 16
MANIFEST = "_manifest.json"

_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = ""


@dataclass
class _Manifest:
    """The table state after a commit. Directory paths are relative to the table root.

    ``layers`` maps each partition to its (directory, compaction level) pairs, oldest first.
    ``latest`` lists the directories written by the last commit.
    """

    label: str | None = None
    notes: dict[str, Any] = field(default_factory=dict)
    layers: dict[str, list[tuple[str, int]]] = field(default_factory=dict)
    latest: list[str] = field(default_factory=list)


class StoredTable:
    """A table of numbered Parquet directories, each written by one commit with a final manifest.

    A commit writes only its own rows. With a ``key``, which must not be null, they are upserted and
    replace all earlier rows with the same key; without one they are appended. An interrupted write
    leaves the previous snapshot readable, and a concurrent writer fails.

    ``part`` is a numeric partition expression that depends only on the key, such as a month.
    Partitions are read and compacted independently: whenever a partition's newest
    ``LAYERS_PER_FOLD`` layers share a compaction level, they are compacted into one. This keeps
    write amplification low.

    With ``retain``, directories written by this instance are deleted after being unreferenced for
    that many commits. Directories from earlier runs are never deleted; see :meth:`superseded`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        part: Column | None = None,
        retain: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self.part = part
        self.retain = retain
        self._commits_unused: dict[str, int] = {}

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self.last_label() is not None

    def last_label(self) -> str | None:
        """Return the latest commit's label, which tells a restarted job where to resume."""
        return self._manifest().label

    def notes(self) -> dict[str, Any]:
        """Return the latest value of each commit metadata key since the last overwrite."""
        return self._manifest().notes

    def read_last_commit(self) -> DataFrame:
        """Read only the rows written by the latest commit."""
        return self._scan(self._manifest().latest)

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the current rows of the given partitions (default: all); empty before any commit."""
        layers = self._manifest().layers
        selected_partitions = (
            layers if partitions is None else layers.keys() & map(str, partitions)
        )
        return self._combine([layers[partition] for partition in selected_partitions])

    def replace(self, rows: DataFrame, label: str = "load", **metadata: Any) -> None:
        """Overwrite the table with ``rows`` and replace all commit metadata with ``metadata``."""
        with sole_writer(self.spark, self.path):
            self._add(_Manifest(), rows, label, metadata)

    def commit(self, rows: DataFrame, label: str = "merge", **metadata: Any) -> None:
        """Atomically upsert or append ``rows`` and record JSON-serializable ``metadata``."""
        with sole_writer(self.spark, self.path):
            self._add(self._manifest(), rows, label, metadata)

    def superseded(self) -> list[str]:
        """List the directories the table no longer references. Do not call during a commit."""
        referenced = self._needed(self._manifest())
        return [
            f"{self.path}/{name}" for name in self._folders() if name not in referenced
        ]

    def _add(
        self, manifest: _Manifest, rows: DataFrame, label: str, metadata: dict[str, Any]
    ) -> None:
        name, partition_dirs = self._write(rows, label)
        manifest.label, manifest.latest = label, list(partition_dirs.values()) or [name]
        manifest.notes.update(metadata)
        for partition, directory in partition_dirs.items():
            manifest.layers.setdefault(partition, []).append((directory, 0))
        self._seal(name, manifest)

        while to_compact := [
            p for p in partition_dirs if _needs_compaction(manifest.layers[p])
        ]:
            input_layers = [manifest.layers[p][-LAYERS_PER_FOLD:] for p in to_compact]
            name, partition_dirs = self._write(
                self._combine(input_layers).hint("rebalance"), "fold"
            )
            for partition, ((_, level), *_) in zip(to_compact, input_layers):
                manifest.layers[partition][-LAYERS_PER_FOLD:] = [
                    (partition_dirs[partition], level + 1)
                ]
            self._seal(name, manifest)
        if self.retain is not None:
            self._remove_own_unused(self._needed(manifest))

    def _write(self, rows: DataFrame, label: str) -> tuple[str, dict[str, str]]:
        """Write the next commit directory and return its name and each partition's directory."""
        last_version = max(self._folders(), default="0").partition(".")[0]
        name = f"{int(last_version) + 1:09d}.{label}"
        path = f"{self.path}/{name}"
        typed_df = rows.select(
            *(F.col(column.name).cast(column.dataType) for column in self.schema)
        )
        if self.part is None:
            typed_df.write.parquet(path)
            return name, {_DEFAULT_PARTITION: name}
        partitioned_df = typed_df.withColumn(_PARTITION_COLUMN, self.part).hint(
            "rebalance", _PARTITION_COLUMN
        )
        partitioned_df.write.parquet(path, partitionBy=_PARTITION_COLUMN)
        partitions = (
            directory.partition("=")[2] for directory in list_names(self.spark, path)
        )
        return name, {p: f"{name}/{_PARTITION_COLUMN}={p}" for p in partitions if p}

    def _seal(self, name: str, manifest: _Manifest) -> None:
        write_text(
            self.spark, f"{self.path}/{name}/{MANIFEST}", json.dumps(asdict(manifest))
        )
        self._commits_unused[name] = 0

    def _folders(self) -> list[str]:
        return [
            name for name in list_names(self.spark, self.path) if name[:9].isdigit()
        ]

    def _manifest(self) -> _Manifest:
        for name in reversed(self._folders()):
            if exists(self.spark, path := f"{self.path}/{name}/{MANIFEST}"):
                return _Manifest(**json.loads(read_text(self.spark, path)))
        return _Manifest()

    @staticmethod
    def _needed(manifest: _Manifest) -> set[str]:
        layer_dirs = [
            directory for layers in manifest.layers.values() for directory, _ in layers
        ]
        return {
            directory.partition("/")[0] for directory in [*layer_dirs, *manifest.latest]
        }

    def _remove_own_unused(self, referenced: set[str]) -> None:
        for name in self._commits_unused.keys() - referenced:
            self._commits_unused[name] += 1
            if self._commits_unused[name] > self.retain:
                file_system, expired_path = resolve_hadoop_path(
                    self.spark, f"{self.path}/{name}"
                )
                file_system.delete(expired_path, True)
                del self._commits_unused[name]

    def _scan(self, directories: Iterable[str]) -> DataFrame:
        paths = (f"{self.path}/{directory}" for directory in directories)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _combine(self, partition_layers: list[list[tuple[str, int]]]) -> DataFrame:
        """Merge the given layers of each partition without sorting the base (oldest) layers."""
        base_dirs = [layers[0][0] for layers in partition_layers]
        delta_dirs = [
            directory for layers in partition_layers for directory, _ in layers[1:]
        ]
        if not (self.key and delta_dirs):
            return self._scan([*base_dirs, *delta_dirs])
        updates = self._scan(delta_dirs)
        unchanged_df = bloom_filter_join(
            self._scan(base_dirs), updates.select(*self.key), "left_anti"
        )
        if any(len(layers) > 2 for layers in partition_layers):
            directory = F.replace("_metadata.file_path", "_metadata.file_name")
            recency_window = Window.partitionBy(*self.key).orderBy(F.desc("_folder"))
            ranked_df = updates.withColumn("_folder", directory).withColumn(
                "_age", F.rank().over(recency_window)
            )
            updates = ranked_df.filter("_age = 1").drop("_folder", "_age")
        return updates.unionByName(unchanged_df)


def _needs_compaction(layers: list[tuple[str, int]]) -> bool:
    """Return whether the newest ``LAYERS_PER_FOLD`` layers share a compaction level.

    Levels never increase from oldest to newest, so comparing the two endpoints is enough.
    """
    return (
        len(layers) >= LAYERS_PER_FOLD and layers[-LAYERS_PER_FOLD][1] <= layers[-1][1]
    )
