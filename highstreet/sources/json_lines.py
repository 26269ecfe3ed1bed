"""Read and write JSON Lines files.

Parsing is permissive: blank lines are skipped, a malformed line produces an all-null row, and a
type mismatch sets only the affected field to null.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from highstreet.session import run_concurrently, session_settings
from highstreet.sources.schemas import Dataset

_CORRUPT_RECORD_COLUMN = "_faulty_line"

# Accept standard JSON only. The parser's default string limit is 20 million characters; a busy
# business's check-in list exceeds it and would silently become an all-null row.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines with a declared schema. Field names are case-sensitive.

    Spark's parser ignores content after the first value and returns partial results for a line
    truncated inside a map. To detect both, each line is first wrapped as ``[line, hash]``: the hash
    is the second element only if the line is exactly one JSON value. The ``explode`` prevents
    the optimizer from re-parsing the line for every filter.
    """
    line = F.col("value")
    line_hash = F.xxhash64(line).cast("string")
    wrapped_line = F.concat(F.lit("["), line, F.lit(","), line_hash, F.lit("]"))
    valid_line = F.when(F.get_json_object(wrapped_line, "$[1]") == line_hash, line)
    record = F.explode(F.array(F.from_json(valid_line, schema, JSON_OPTIONS))).alias(
        "record"
    )
    return (
        spark.read.text(path)
        .filter(line.rlike(r"\S"))
        .select(record)
        .select("record.*")
    )


def infer_json_schemas(spark: SparkSession, paths: Sequence[str]) -> list[StructType]:
    """Infer the schema of each path from all its lines, which requires a full scan."""

    def infer_schema(path: str) -> StructType:
        inferred = spark.read.options(**JSON_OPTIONS).json(path).schema
        return StructType(
            [field for field in inferred if field.name != _CORRUPT_RECORD_COLUMN]
        )

    with session_settings(spark, {"spark.sql.caseSensitive": "true"}):
        return run_concurrently(spark, infer_schema, paths)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write one JSON object per row to a new directory, using the site's timestamp format."""
    writer = df.write.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
    writer.json(path, ignoreNullFields=False)


@dataclass(frozen=True)
class JsonExport:
    """An export directory with one ``<file_prefix><dataset>.json`` file or directory per dataset.

    ``sign_up_field`` is the JSON field in user records that maps to the ``member_since`` column.
    """

    root: str
    file_prefix: str = ""
    sign_up_field: str = "member_since"

    def path(self, dataset: Dataset) -> str:
        """Return the path to the dataset's JSON Lines data."""
        return f"{self.root}/{self.file_prefix}{dataset.name}.json"

    def read(
        self, spark: SparkSession, dataset: Dataset, only: Collection[str] = ()
    ) -> DataFrame:
        """Read a dataset with its declared schema; with ``only``, parse just those columns."""
        selected = [
            column for column in dataset.json_schema if not only or column.name in only
        ]
        read_schema = StructType(
            [
                StructField(self._field(column.name), column.dataType)
                for column in selected
            ]
        )
        df = read_json_lines(spark, self.path(dataset), read_schema)
        return df.toDF(*(column.name for column in selected))

    def fields(self, dataset: Dataset) -> list[str]:
        """Return the expected JSON field names for the dataset's columns."""
        return [self._field(name) for name in dataset.schema.names]

    def write(self, df: DataFrame, dataset: Dataset) -> None:
        """Write a dataset's table in the format that :meth:`read` expects."""
        write_json_lines(df.toDF(*map(self._field, df.columns)), self.path(dataset))

    def _field(self, column: str) -> str:
        return self.sign_up_field if column == "member_since" else column
