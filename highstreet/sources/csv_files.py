"""Read and write headerless CSV directories, the export format for results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Escape characters for a quote inside a quoted field. Spark defaults to a backslash, while
# spreadsheets and RFC 4180 expect a doubled quote.
BACKSLASH = "\\"
DOUBLED_QUOTE = '"'


def write_csv(
    frame: DataFrame, path: str, escape: str = BACKSLASH, quote_all: bool = False
) -> None:
    """Write a DataFrame as headerless CSV, overwriting ``path``. String values are trimmed.

    Without ``quote_all``, readers interpret a U+FEFF at the start of a file as a byte order mark.
    """
    frame.write.csv(
        path, mode="overwrite", header=False, escape=escape, quoteAll=quote_all
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    escape: str = BACKSLASH,
    keep_empty: bool = False,
) -> DataFrame:
    """Read the output of :func:`write_csv`. Empty strings become null unless ``keep_empty``."""
    # Strings are trimmed on write, so a single space as null marker cannot collide with a value.
    null_marker = " " if keep_empty else ""
    reader = spark.read.options(
        escape=escape, nullValue=null_marker, multiLine=True, lineSep="\n"
    )
    return reader.csv(path, schema)
