"""Tests for attribute tags and the enriched business table."""

import ast
from collections import defaultdict

from highstreet.catalog import get_reference_sql
from highstreet.features.attributes import attribute_tags, attribute_true_keys
from highstreet.features.enrichment import (
    get_complete_businesses,
    enrich,
    enrich_businesses,
)
from highstreet.features.opening_hours import weekly_business_hours
from highstreet.sources.tables import read_table
from tests.support.building import listing, load_rows, table, write_tables
from tests.support.comparing import assert_rows, connect_duckdb

PARKING = "{'Lot': True, 'street': False, 'garage': 1}"


def reference_true_keys(value):
    if not value or value[0] + value[-1] != "{}":
        return None
    try:
        entries = ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return None
    if not isinstance(entries, dict) or set(map(type, entries)) - {str}:
        return None
    return ",".join(key for key in entries if entries[key] == 1)


def reference_is_present(value):
    for prefix in ("u'", "'"):
        if value and value.startswith(prefix) and value[len(prefix) :].endswith("'"):
            value = value[len(prefix) : -1]
    return value not in (None, "False")


def test_keys_tags_and_enriched_rows_match_reference_implementation(spark, data_dir):
    rows = load_rows(data_dir, "businesses")
    rows = [row for row in rows if None not in (row["business_id"], row["categories"])]
    entries = [
        (row["business_id"], key, value, reference_true_keys(value))
        for row in rows
        for key, value in (row["attributes"] or {}).items()
    ]
    assert_rows(attribute_true_keys(spark, data_dir), entries)

    tags = defaultdict(list)
    for business_id, key, value, true_keys in entries:
        if reference_is_present(value):
            tags[business_id].append(
                (f"{key}:{true_keys}" if true_keys else key).lower()
            )
    tag_strings = {
        business_id: "|".join(sorted(values)) for business_id, values in tags.items()
    }
    assert_rows(
        attribute_tags(spark, data_dir),
        [(id_, len(tags[id_]), tag_strings[id_]) for id_ in tags],
    )

    weekly_rows = (
        connect_duckdb(data_dir)
        .sql(get_reference_sql(weekly_business_hours))
        .fetchall()
    )
    hours = {business_id: total for business_id, _, _, total, _ in weekly_rows}
    expected = []
    for business_id, *passthrough, _, categories, _ in map(dict.values, rows):
        if business_id in tag_strings and business_id in hours:
            category_list = categories.lower().split(", ")
            derived = (
                "|".join(category_list),
                len(category_list),
                tag_strings[business_id],
                hours[business_id],
            )
            expected.append((business_id, *passthrough, *derived))
    assert_rows(enrich_businesses(spark, data_dir), expected)


def test_parses_all_attributes_of_categorized_businesses(spark, tmp_path):
    row = listing("a", attributes={"Parking": PARKING, "WiFi": None})
    rows = [
        row,
        row,
        listing("b", categories=None),
        listing(None),
        listing("c", attributes={}),
    ]
    expected = [("a", "Parking", PARKING, "Lot,garage"), ("a", "WiFi", None, None)] * 2
    assert_rows(
        attribute_true_keys(spark, write_tables(tmp_path, businesses=rows)), expected
    )


def test_aggregates_tags_by_business_id(spark, tmp_path):
    rows = [
        listing(
            "a", attributes={"WiFi": "u'no'", "Parking": PARKING, "Dogs": "u'False'"}
        ),
        listing(
            "a", attributes={"WIFI": "None", "Mood": "{'calm': False}", "Noise": None}
        ),
        listing("a", attributes={"Ignored": "True"}, categories=None),
        listing("only false", attributes={"WiFi": "False"}),
        listing("no map", attributes=None),
    ]
    expected = [("a", 4, "mood|parking:lot,garage|wifi|wifi")]
    assert_rows(
        attribute_tags(spark, write_tables(tmp_path, businesses=rows)), expected
    )


def test_duplicate_rows_share_business_level_aggregates(spark, tmp_path):
    rows = [
        listing("twice", categories="Pets, , PETS", attributes=None),
        listing("twice", hours={"Sunday": "17:0-2:0"}),
        listing("bad hours", hours={"Monday": "closed"}),
        listing("no hours", hours={}),
        listing("no attributes", attributes={"WiFi": "'False'"}),
        listing("no categories", categories=None),
        {},
    ]
    enriched_df = enrich_businesses(spark, write_tables(tmp_path, businesses=rows))
    expected = [
        ("twice", "pets||pets", 3, "wifi", 55.0),
        ("twice", "cafés", 1, "wifi", 55.0),
        ("bad hours", "cafés", 1, "wifi", None),
    ]
    assert_rows(enriched_df.select("business_id", *enriched_df.columns[-4:]), expected)


def test_enrich_returns_categories_and_tags_as_arrays(spark):
    enriched_df = enrich(
        table(spark, "businesses", listing("a", categories="Pets, Vets"))
    )
    assert_rows(
        enriched_df.select("categories", "overall_attributes"),
        [(["pets", "vets"], ["wifi"])],
    )


def test_complete_businesses_match_enriched_businesses(spark, data_dir):
    businesses_df = read_table(spark, data_dir, "businesses")
    columns = ["business_id", "total_business_hours"]
    expected = enrich(businesses_df).select(columns).distinct().collect()
    assert_rows(get_complete_businesses(businesses_df).select(columns), expected)
