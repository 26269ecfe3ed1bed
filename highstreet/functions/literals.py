"""Parse attribute values, which the site stores as Python-style literals."""

import ast

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Quotes around a string value, in the order they are stripped: u'...', then '...'.
_ENCLOSING_QUOTE_PATTERNS = (r"^u'(.*)'$", r"^'(.*)'$")

# All values that equal "False" after unquoting.
_FALSE_LITERALS = ("False", "'False'", "u'False'", "u''False''")

# Fast path for nearly all dicts: flat, with simple unique keys and True, False or None values.
# The entry limit prevents a regex stack overflow; longer dicts fall back to the full parser.
_SIMPLE_ENTRY_PATTERN = r"u?('[\w-]+'): (?:True|False|None)(?!.*\1)(?:, |(?=\}))"
_SIMPLE_DICT_PATTERN = rf"\A\{{(?:{_SIMPLE_ENTRY_PATTERN}){{0,64}}\}}\z"
_SIMPLE_TRUE_KEY_PATTERN = r"'([\w-]+)': True"


def unquote(value: Column) -> Column:
    """Strip one enclosing ``u'...'`` and then one enclosing ``'...'``."""
    for pattern in _ENCLOSING_QUOTE_PATTERNS:
        value = F.regexp_replace(value, pattern, "$1")
    return value


def is_present(value: Column) -> Column:
    """Check whether a business has an attribute, meaning its value is neither null nor False."""
    return value.isNotNull() & ~value.isin(*_FALSE_LITERALS)


def extract_simple_true_keys(value: Column) -> Column:
    """Return the comma-separated keys set to True in a simple dict literal, otherwise null."""
    keys = F.array_join(
        F.regexp_extract_all(value, F.lit(_SIMPLE_TRUE_KEY_PATTERN), 1), ","
    )
    return F.when(value.rlike(_SIMPLE_DICT_PATTERN), keys)


def needs_parsing(value: Column) -> Column:
    """Check for a value in braces that is not a simple dict (escapes, nesting, numbers, errors)."""
    in_braces = value.isNotNull() & value.startswith("{") & value.endswith("}")
    return in_braces & ~value.rlike(_SIMPLE_DICT_PATTERN)


def parse_true_keys(literal: Column) -> Column:
    """Parse a dict literal and return the comma-separated keys whose value equals True.

    The result is null unless the input is a dict with string keys. The literal is never executed.
    """

    def parse_literal(text: str) -> bytes | None:
        try:
            parsed = ast.literal_eval(text)
        except (
            SyntaxError,
            ValueError,
            TypeError,
            OverflowError,
            MemoryError,
            RecursionError,
        ):
            return None
        if not isinstance(parsed, dict) or not all(
            isinstance(key, str) for key in parsed
        ):
            return None
        keys = ",".join(key for key, flag in parsed.items() if flag == 1)
        return keys.encode(errors="replace")

    @F.arrow_udf(StringType())
    def parse_distinct_literals(literals: pa.Array) -> pa.Array:
        encoded = literals.dictionary_encode()
        true_keys = pa.array(
            map(parse_literal, encoded.dictionary.to_pylist()), pa.string()
        )
        return true_keys.take(encoded.indices)

    return parse_distinct_literals(literal)
