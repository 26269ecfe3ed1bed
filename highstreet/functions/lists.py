"""Parse lists that the site stores as delimited strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delimiters for friend IDs and category names, check-in timestamps, and award years.
NAME_SEPARATOR = ", "
TIME_SEPARATOR = r",\s*"
YEAR_SEPARATOR = ","

# The site usually writes the award year 2020 with a stray comma.
MALFORMED_YEAR = "20,20"
REPAIRED_YEAR = "2020"


def split_names(text: Column | str) -> Column:
    """Split a friend or category list without trimming elements or dropping empty ones."""
    return F.split(text, NAME_SEPARATOR)


def name_count(text: Column) -> Column:
    """Count the elements of :func:`split_names` without building the array; null for null input."""
    separator_bytes = F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit(NAME_SEPARATOR))
    )
    return (separator_bytes / len(NAME_SEPARATOR)).cast("int") + 1


def split_categories(categories: Column | str) -> Column:
    """Split a category list into lowercase names."""
    return split_names(F.lower(categories))


def time_list(text: Column | str) -> Column:
    """Split a check-in list into strings, keeping empty and malformed elements."""
    return F.split(text, TIME_SEPARATOR)


def award_list(elite: Column | str) -> Column:
    """Split a list of award years after repairing the malformed 2020.

    The repair keeps the legacy substring replacement: ``2018,2020,2021`` yields 2018 and 20202021.
    """
    return F.split(
        F.replace(elite, F.lit(MALFORMED_YEAR), F.lit(REPAIRED_YEAR)), YEAR_SEPARATOR
    )


def award_year(piece: Column) -> Column:
    """Parse an :func:`award_list` element as an integer; null unless it is exactly four digits."""
    return F.when(piece.rlike(r"\A[0-9]{4}\z"), piece.try_cast("int"))
