"""Build small test tables from rows that specify only the relevant columns."""

import json
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from highstreet.sources.schemas import TABLE_SCHEMAS
from highstreet.sources.tables import get_table_path

at = datetime.fromisoformat

OFFICE_HOURS = dict.fromkeys(
    ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday"], "9:0-17:0"
)


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema; omitted columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name]))


def table(spark: SparkSession, name: str, *rows: dict) -> DataFrame:
    """Build a DataFrame from the rows using :func:`make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all tables to ``folder`` as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            get_table_path(str(folder), name),
        )
    return str(folder)


def load_rows(data_dir: str, name: str) -> list[dict]:
    """Read a table's rows as dictionaries without using Spark."""
    return pq.read_table(get_table_path(data_dir, name)).to_pylist(
        maps_as_pydicts="strict"
    )


def listing(business_id: str | None, **columns: object) -> dict:
    """Build a business row eligible for both business reports; ``columns`` overrides defaults."""
    defaults = {
        "categories": "Cafés",
        "attributes": {"WiFi": "True"},
        "hours": OFFICE_HOURS,
    }
    return {
        "business_id": business_id,
        "name": "Shop",
        "is_open": 1,
        **defaults,
        **columns,
    }


def review(
    review_id: str | None, user_id: str | None, business_id: str | None, **columns
) -> dict:
    """Build a three-star review row with no votes; ``columns`` overrides defaults."""
    ids = {"review_id": review_id, "user_id": user_id, "business_id": business_id}
    return {**ids, "stars": 3.0, "useful": 0, "funny": 0, "cool": 0, **columns}


def make_feed_line(
    line_id: int, dataset: str, content: dict | str, day: int = 2
) -> dict:
    """Build a feed line delivered on ``day`` of January 2024, serializing dict content as JSON."""
    line = content if isinstance(content, str) else json.dumps(content)
    delivered_at = datetime(2024, 1, day, 10)
    return {
        "line_id": line_id,
        "dataset": dataset,
        "delivered_at": delivered_at,
        "line": line,
    }
