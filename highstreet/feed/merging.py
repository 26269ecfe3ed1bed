"""Shared incremental merge logic: detecting a new export and finding pending deliveries."""

import hashlib
import json
from abc import ABC, abstractmethod
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highstreet.feed.validity import mark_always_valid
from highstreet.sources.leases import sole_writer
from highstreet.sources.schemas import Dataset
from highstreet.sources.stored_table import StoredTable
from highstreet.sources.tables import (
    repartition_for_parsing,
    create_empty_df,
    read_table,
    list_table_files,
)


class DeliveryMerge(ABC):
    """A ``table`` initialized from a ``dataset`` export and updated incrementally from deliveries.

    Progress is tracked in the table's commit metadata, so it is always consistent with the data.
    """

    dataset: Dataset
    table: StoredTable
    starts_from_export = True

    @abstractmethod
    def load(self, export_df: DataFrame, **metadata: Any) -> None:
        """Rebuild the table from a full export."""

    @abstractmethod
    def merge(self, feed_lines: DataFrame, **metadata: Any) -> DataFrame | None:
        """Merge lines from any deliveries. Idempotent: reapplying a line is a no-op."""

    def replay(self, feed_lines: DataFrame, **metadata: Any) -> DataFrame:
        """Merge once and return every row version daily merges would produce, with its validity."""
        raise NotImplementedError(f"{type(self).__name__} cannot show its earlier days")

    def refresh(
        self, data_dir: str, until: date = date.max, since: date | None = None
    ) -> DataFrame:
        """Apply the deliveries in ``data_dir`` through ``until`` (inclusive) and return the table.

        A delivery is parsed only if it is new (including late arrivals) or its line count changed.
        The table is rebuilt if the export's rows changed or it has already advanced past ``until``.

        With ``since``, returns the row history from that date onward, as :meth:`replay` does. A
        table that has advanced past that date is also rebuilt.
        """
        spark = self.table.spark
        delivered_at = F.col("delivered_at")
        lines = read_table(spark, data_dir, "feed_lines").filter(
            (F.col("dataset") == self.dataset.name)
            & (delivered_at.cast("date") <= until)
        )
        with sole_writer(spark, f"{self.table.path}/_refresh"):
            self.settle()
            applied = self._applied_to_current_export(data_dir, since or until)
            line_counts = dict(
                lines.groupBy(delivered_at.cast("string")).count().collect()
            )
            if pending := [
                ts for ts, count in line_counts.items() if applied.get(ts) != count
            ]:
                is_pending = delivered_at.isin(
                    [F.lit(ts).cast("timestamp_ntz") for ts in pending]
                )
                pending_lines = repartition_for_parsing(lines.filter(is_pending))
                if since:
                    return self.replay(pending_lines, applied=applied | line_counts)
                self.merge(pending_lines, applied=applied | line_counts)
            return mark_always_valid(self.read()) if since else self.read()

    def settle(self) -> None:
        """Complete any work left by an interrupted run. A no-op for single-commit merges."""

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return self.table.read()

    def _applied_to_current_export(self, data_dir: str, until: date) -> dict[str, int]:
        """Load the export if needed and return the line count of each delivery applied since."""
        spark, metadata = self.table.spark, self.table.notes()
        if any(ts[:10] > until.isoformat() for ts in metadata.get("applied", ())):
            metadata = {}
        if self.starts_from_export:
            files = list_table_files(spark, data_dir, self.dataset.table)
            export_df = read_table(spark, data_dir, self.dataset.table)
        else:
            files = {}
            export_df = create_empty_df(spark, self.dataset.schema)
        files_hash = hashlib.sha256(
            json.dumps(files, sort_keys=True).encode()
        ).hexdigest()
        if files_hash != metadata.get("export_files"):
            checksum = _checksum(export_df)
            if checksum != metadata.get("export_rows"):
                self.load(export_df, export_files=files_hash, export_rows=checksum)
                return {}
        return metadata.get("applied", {})


def _checksum(df: DataFrame) -> str:
    """Compute a content checksum of an export, independent of row order and file layout."""
    hash_cols = (
        F.struct(
            F.isnull(name),
            F.map_entries(name) if dtype.startswith("map") else F.col(name),
        )
        for name, dtype in df.dtypes
    )
    return str(df.agg(F.sum(F.xxhash64(*hash_cols).cast("decimal(38, 0)"))).first()[0])
