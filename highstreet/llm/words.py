"""Column expressions for word tokenization."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokenize_words(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}\p{M}]+"), "")


def count_whitespace_tokens(text: Column) -> Column:
    """Count the tokens delimited by ASCII whitespace."""
    return F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")).cast("bigint")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate an expression used in a lambda for every array element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def shingle_hashes(words: Column, width: int) -> Column:
    """Return the 64-bit hash of each ``width``-word shingle: one for short input, none if empty."""

    def hash_shingles(tokens: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(tokens) - width, F.lit(0)))
        hashes = F.transform(
            starts,
            lambda start: F.xxhash64(*(F.get(tokens, start + i) for i in range(width))),
        )
        return F.when(F.size(tokens) > 0, hashes).otherwise(F.array())

    return let(words, hash_shingles)
