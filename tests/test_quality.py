"""Test the data quality checks for duplicate IDs and invalid business locations."""

from collections import defaultdict

from highstreet.quality.conflicts import TABLE_KEYS, conflicting_records, find_conflicts
from highstreet.quality.locations import find_misplaced
from tests.support.building import listing, load_rows, table
from tests.support.comparing import assert_rows


def test_conflicting_records_match_reference(spark, data_dir):
    groups = defaultdict(list)
    for table_name, key in TABLE_KEYS.items():
        for row in load_rows(data_dir, table_name):
            groups[table_name, row[key]].append(row)

    expected = []
    for (table_name, entity_id), rows in groups.items():
        if entity_id is not None and len(rows) > 1:
            version_count = sum(
                row not in rows[:index] for index, row in enumerate(rows)
            )
            diff_columns = [
                col for col in rows[0] if any(row[col] != rows[0][col] for row in rows)
            ]
            expected.append(
                (
                    table_name,
                    entity_id,
                    len(rows),
                    version_count,
                    "|".join(diff_columns),
                )
            )
    assert_rows(conflicting_records(spark, data_dir), expected)


def test_find_conflicts_ignores_map_order_and_detects_null_differences(spark):
    businesses = table(
        spark,
        "businesses",
        listing("a", attributes={"WiFi": "True", "Dogs": None}),
        listing("a", attributes={"Dogs": None, "WiFi": "True"}),
        listing("b", hours={}),
        listing("b", hours=None, name=None),
    )
    expected = [("a", 2, 1, ""), ("b", 2, 2, "name|hours")]
    assert_rows(find_conflicts(businesses, "business_id"), expected)


def test_find_misplaced_classifies_each_location_error(spark):
    invalid_coords = {
        "missing": (None, -100.0),
        "placeholder": (0.0, 0.0),
        "swapped": (-100.0, 40.0),
        "out_of_range": (40.0, 260.0),
        "far_from_city": (41.0, -100.0),
    }
    valid_coords = {f"fine {step}": (40 + step / 10, -100.0) for step in range(3)}
    rows = [
        listing(name, state="AA", city="Ash", latitude=latitude, longitude=longitude)
        for name, (latitude, longitude) in (invalid_coords | valid_coords).items()
    ]
    rows.append(listing("no city to judge by", latitude=1.0, longitude=2.0))

    actual = find_misplaced(table(spark, "businesses", *rows))

    assert_rows(
        actual.select("business_id", "problem"), zip(invalid_coords, invalid_coords)
    )
