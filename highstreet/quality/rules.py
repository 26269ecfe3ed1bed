"""Row-level validation rules for values that have the correct type but are invalid."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.features.listings import has_valid_location
from highstreet.features.reviews import has_valid_rating
from highstreet.functions.lists import time_list
from highstreet.functions.times import extract_timestamps, strict_time
from highstreet.operators.summaries import aggregate_to_rows
from highstreet.sources.schemas import COMPLIMENT_COLUMNS, VOTE_COLUMNS
from highstreet.sources.tables import read_table

_MAX_COUNTER_VALUE = 2**31 - 1


def build_row_rules() -> dict[str, dict[str, Column]]:
    """Return the violation condition for each rule, keyed by table and rule name."""
    counter_columns = ("review_count", "fans", *VOTE_COLUMNS, *COMPLIMENT_COLUMNS)
    valid_timestamps = F.array_compact(extract_timestamps("date"))
    sign_up = F.col("member_since")
    return {
        "businesses": {
            "stars_off_scale": ~has_valid_rating(),
            "unknown_open_flag": ~F.col("is_open").isin(0, 1),
            "unusable_location": ~has_valid_location(),
        },
        "site_users": {
            "malformed_sign_up": sign_up.isNotNull() & strict_time(sign_up).isNull(),
            "negative_counter": F.least(*counter_columns) < 0,
            "saturated_counter": F.greatest(*counter_columns) == _MAX_COUNTER_VALUE,
        },
        "reviews": {
            "stars_off_scale": ~has_valid_rating(),
            "negative_votes": F.least(*VOTE_COLUMNS) < 0,
            "empty_text": F.col("text") == "",
        },
        "checkins": {
            "malformed_time": F.size(valid_timestamps) < F.size(time_list("date"))
        },
        "tips": {"empty_text": F.col("text") == ""},
    }


def count_violations(df: DataFrame, table: str, rules: dict[str, Column]) -> DataFrame:
    """Return one row per rule with its violation count, computed in a single pass."""
    counts = [
        F.struct(
            F.lit(table).alias("source_table"),
            F.lit(name).alias("rule"),
            F.count("*").alias("total_rows"),
            F.count_if(is_violation).alias("violating_rows"),
        )
        for name, is_violation in rules.items()
    ]
    return aggregate_to_rows(df, counts)


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with invalid values, such as out-of-range ratings or negative votes."""
    counts = [
        count_violations(read_table(spark, data_dir, table), table, rules)
        for table, rules in build_row_rules().items()
    ]
    return reduce(DataFrame.unionByName, counts)
