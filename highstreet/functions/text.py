"""Tokenize review text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_PATTERN = r"[\p{L}\p{N}][\p{L}\p{N}\p{M}']*"
_TERM_PATTERN = rf"(?:(?:not|no|never) )?{_WORD_PATTERN}(?:(?<=n't) {_WORD_PATTERN})?"


def terms(text: Column | str) -> Column:
    """Tokenize text into lowercase words, keeping a negation such as ``not bad`` as one term."""
    return F.coalesce(
        F.regexp_extract_all(F.lower(text), F.lit(_TERM_PATTERN), 0), F.array()
    )


def strip_negation(term: Column | str) -> Column:
    """Remove any negation prefix from a token produced by :func:`terms`."""
    return F.substring_index(term, " ", -1)


def sentences(text: Column | str) -> Column:
    """Split text on sentence-ending punctuation and newlines."""
    return F.regexp_extract_all(text, F.lit(r"[^.!?\n]+"), 0)
