"""Inspect raw JSON values before any schema coercion."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from highstreet.sources.json_lines import JSON_OPTIONS

# Type names returned by json_kind. An integer is a number with no fraction or exponent
# that fits in 64 bits.
TEXT = "STRING"
INTEGER = "BIGINT"
NUMBERS = (INTEGER, "DECIMAL", "DOUBLE")
BOOLEAN = "BOOLEAN"
OBJECT = "OBJECT"
ARRAY = "ARRAY"
NULL = "VOID"


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only ASCII whitespace."""
    return ~line.rlike(r"\S")


def parse_json_object(line: Column) -> Column:
    """Parse a line into a map of fields; null unless it is exactly one standard JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the line is wrapped
    in an array that ends with the line's hash as a sentinel, which is the second element only if
    there is no trailing content. The result is a one-row generator, because the optimizer would
    inline a plain expression into every filter that uses it and reparse the line each time.
    """
    sentinel = F.xxhash64(line)
    envelope = F.concat(F.lit('{"_sealed":['), line, F.lit(","), sentinel, F.lit("]}"))
    parsed = F.from_json(envelope, "_sealed variant", JSON_OPTIONS)["_sealed"]

    def extract_object(array: Column) -> Column:
        is_single_value = F.try_variant_get(array, "$[1]", "bigint") == sentinel
        return F.when(
            is_single_value, F.try_variant_get(array, "$[0]", "map<string, variant>")
        )

    return F.explode(F.transform(F.array(parsed), extract_object))


def json_kind(value: Column) -> Column:
    """Return the type of a JSON value as one of this module's constants."""
    return F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)


def json_text(value: Column) -> Column:
    """Return the contents of a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == TEXT, value.try_cast("string"))


def json_object_values(value: Column) -> Column:
    """Return the values of a JSON object, or null for any other type."""
    return F.map_values(F.try_variant_get(value, "$", "map<string, variant>"))
