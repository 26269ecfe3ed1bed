"""Test sketch-based estimates against exact values."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from highstreet.insights.categories import approx_reviewer_reach, estimate_reach
from highstreet.quality import sketches
from highstreet.sources.schemas import COMPLIMENT_COLUMNS, VOTE_COLUMNS
from highstreet.sources.versions import get_latest_version_path
from tests.support.building import load_rows
from tests.support.comparing import assert_rows


def is_within_tolerance(estimate, exact, rel_tol):
    return abs(estimate - exact) <= max(rel_tol * exact, 2)


def test_key_profile(spark, data_dir):
    profile = sketches.approx_key_profile(spark, data_dir).collect()
    assert len(profile) == 8
    for table, column, row_count, null_count, distinct_count in profile:
        values = [row[column] for row in load_rows(data_dir, table)]
        assert (row_count, null_count) == (len(values), values.count(None))
        assert is_within_tolerance(distinct_count, len(set(values) - {None}), 0.05)


def test_user_quantiles(spark, data_dir):
    metric_columns = {
        "fans": ["fans"],
        "total_rate_value_sent": VOTE_COLUMNS,
        "total_compliment_received": COMPLIMENT_COLUMNS,
    }
    values = defaultdict(list)
    for user in load_rows(data_dir, "site_users"):
        if user["user_id"] is None:
            continue
        if user["friends"] is not None:
            values["friends_number"].append(len(user["friends"].split(", ")))
        for metric, columns in metric_columns.items():
            if None not in (terms := [user[name] for name in columns]):
                values[metric].append(sum(terms))

    quantiles = sketches.approx_user_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 24
    for metric, percentile, count, value in quantiles:
        ordered = sorted(values[metric])
        assert count == len(ordered) and value in ordered
        min_rank = bisect_left(ordered, value) + 1
        max_rank = bisect_right(ordered, value)
        tolerance = 0.001 * count + 1
        assert min_rank - tolerance <= percentile / 100 * count <= max_rank + tolerance


def test_heavy_hitters(spark, data_dir):
    actual = sketches.approx_heavy_keys(spark, data_dir).collect()
    for column in ("business_id", "user_id"):
        counts = Counter(row[column] for row in load_rows(data_dir, "reviews"))
        del counts[None]
        reported = [row for row in actual if row["source_column"] == column]
        heavy_hitters = {
            key for key, count in counts.items() if count >= 0.002 * counts.total()
        }
        assert heavy_hitters <= {row["entity_id"] for row in reported}
        for _, key, estimate, non_null_count in reported:
            assert non_null_count == counts.total()
            assert counts[key] >= 0.001 * non_null_count >= abs(estimate - counts[key])


def test_heavy_hitters_when_cardinality_far_exceeds_sketch_capacity(spark):
    """Key 0 accounts for exactly 0.2% of a million non-null rows, and key 1 for just under 0.1%."""
    key_expr = (
        "CASE WHEN id >= 1e6 THEN NULL WHEN id % 500 = 0 THEN 0"
        " WHEN id % 1002 = 1 THEN 1 ELSE id END"
    )
    df = spark.range(0, 3_000_000, numPartitions=20).selectExpr(
        f"string({key_expr}) AS key"
    )
    ((_, value, estimate, non_null_count),) = sketches.find_heavy_hitters(
        df, ["key"]
    ).collect()
    assert (value, non_null_count) == ("0", 1_000_000)
    assert abs(estimate - 2000) <= 500


def test_reach_is_estimated_from_stored_sketches(spark, data_dir, tmp_path):
    categories = defaultdict(set)
    reviewers = defaultdict(set)
    for row in load_rows(data_dir, "businesses"):
        categories[row["business_id"]] |= set(
            (row["categories"] or "").lower().split(", ")
        ) - {""}
    for row in load_rows(data_dir, "reviews"):
        if None not in (row["user_id"], row["business_id"], row["date"]):
            for category in categories[row["business_id"]]:
                reviewers[category, row["date"].year].add(row["user_id"])

    reach = sorted(approx_reviewer_reach(spark, data_dir, str(tmp_path)).collect())

    assert [row[:2] for row in reach] == sorted(reviewers)
    cumulative_reviewers = defaultdict(set)
    for category, year, yearly_reach, cumulative_reach in reach:
        cumulative_reviewers[category] |= reviewers[category, year]
        assert is_within_tolerance(yearly_reach, len(reviewers[category, year]), 0.05)
        assert is_within_tolerance(
            cumulative_reach, len(cumulative_reviewers[category]), 0.05
        )
    (sketch_dir,) = tmp_path.iterdir()
    version_path = get_latest_version_path(spark, str(tmp_path), sketch_dir.name)
    assert_rows(estimate_reach(spark.read.parquet(version_path)), reach)
