"""Test account purging, warehouse loading, duplicate listing detection and field validation."""

import json
import random
from collections import Counter
from datetime import date
from functools import cache

import pytest

from highstreet.plans import purging, warehouse
from highstreet.quality.duplicates import duplicate_listings, find_duplicates
from highstreet.quality.fields import check_export_fields, warn_on_all_null_fields
from highstreet.sources.json_lines import JsonExport
from highstreet.sources.schemas import CHECKIN, DATASETS
from highstreet.sources.stored_table import MANIFEST
from highstreet.sources.versions import get_latest_version_path
from tests.support import graphs
from tests.support.building import at, listing, load_rows, review, write_tables
from tests.support.comparing import assert_rows
from tests.test_spatial import compute_pairwise_distances


def test_purge_never_stores_deleted_rows_and_is_idempotent_after_failure(
    spark, tmp_path
):
    users = [
        {"user_id": "gone", "member_since": "2019-12-31 23:59:59", "friends": "gone"},
        {
            "user_id": "new",
            "member_since": "2020-01-01 00:00:00",
            "friends": " x,gone ,, x,y",
        },
        {"user_id": "writer", "member_since": "2010-01-01 00:00:00", "friends": "gone"},
        {"user_id": "timeless", "member_since": "2010-01-01", "friends": "x,,Gone"},
    ]
    reviews = [
        review("r", key, "b", date=at("2019-05-01"))
        for key in ("gone", "stranger", None)
    ]
    tips = [{"user_id": "writer", "date": at("2020-01-01")}, *[{"user_id": "gone"}] * 2]
    data_dir = write_tables(
        tmp_path / "data", site_users=users, reviews=reviews, tips=tips
    )
    store = purging.PurgedStore(spark, str(tmp_path / "store"))
    cutoff = date(2020, 1, 1)

    store.purge(data_dir, cutoff)
    max(tmp_path.glob(f"store/purge_log/*/{MANIFEST}")).unlink()
    for _ in range(2):
        store.purge(data_dir, cutoff)

    friends_df = store.tables["site_users"].read().select("user_id", "friends")
    assert_rows(
        friends_df, [("new", "x, x, y"), ("writer", "None"), ("timeless", "x,,Gone")]
    )
    assert_rows(
        store.tables["reviews"].read().select("user_id"), [("stranger",), (None,)]
    )
    assert_rows(
        store.log.read(), [("site_users", 1, 2), ("reviews", 1, 0), ("tips", 2, 0)]
    )
    version_globs = (f"{table.path}/0*" for table in store.tables.values())
    all_versions_df = spark.read.schema("user_id string").parquet(*version_globs)
    assert (
        all_versions_df.count() == 12
        and all_versions_df.filter("user_id = 'gone'").isEmpty()
    )
    with pytest.raises(ValueError, match="another purge"):
        store.purge(data_dir, date(2021, 1, 1))


def test_warehouse_builds_date_dimension_and_detects_key_violations(spark, tmp_path):
    tips = [{"business_id": "a", "date": at("2023-12-31 23:59")}, {"text": "undated"}]
    data_dir = write_tables(tmp_path, businesses=[listing("a")], tips=tips)
    warehouse.activity_warehouse(spark, data_dir, str(tmp_path))
    version_dir = get_latest_version_path(spark, str(tmp_path), "warehouse")
    table_names = [warehouse.FACT_TABLE, *warehouse.DIMENSION_KEYS]
    tables = {name: spark.read.parquet(f"{version_dir}/{name}") for name in table_names}

    sunday_row = (20231231, date(2023, 12, 31), 2023, 4, 12, 7)
    assert_rows(tables["calendar"], [(0, *[None] * 5), sunday_row])
    for invalid_users_df in (
        tables["users"].limit(0),
        tables["users"].union(tables["users"]),
    ):
        with pytest.raises(ValueError, match="user_key"):
            warehouse.verify_foreign_keys(tables | {"users": invalid_users_df})


@cache
def edit_distance(one: str, other: str) -> int:
    if not (one and other):
        return len(one + other)
    replace_cost = edit_distance(one[1:], other[1:]) + (one[0] != other[0])
    return min(
        replace_cost,
        edit_distance(one[1:], other) + 1,
        edit_distance(one, other[1:]) + 1,
    )


def reference_duplicates(rows: list[dict]) -> list[tuple]:
    ids, points = {row["business_id"] for row in rows} - {None}, []
    for row in rows:
        name = "".join(
            ch for ch in (row["name"] or "").lower() if ch.isalpha() or ch.isdecimal()
        )
        coords = row["latitude"], row["longitude"]
        if (
            row["business_id"] in ids
            and name
            and None not in coords
            and coords != (0, 0)
        ):
            points.append((row["business_id"], *coords, name))
    points = [point for point in points if abs(point[1]) <= 90 and abs(point[2]) <= 180]
    pairs = [
        (left[0], right[0])
        for left, distances in zip(points, compute_pairwise_distances(points))
        for right, metres in zip(points, distances)
        if metres <= 500
        and 5 * edit_distance(left[3], right[3]) <= max(len(left[3]), len(right[3]))
    ]
    graph = graphs.build_undirected_graph(pairs, ids)
    components = graphs.find_connected_components(graph)
    sizes = Counter(components.values())
    return [
        (node, min_id, sizes[min_id], len(graph[node]))
        for node, min_id in components.items()
    ]


def test_duplicate_listings_match_brute_force_reference(spark, awkward_dir, tmp_path):
    rng = random.Random(3)
    rows = load_rows(awkward_dir, "businesses")
    for index in range(500):
        chars = list("Café-Zur 7 Sonnen & Söhne"[: rng.randint(1, 25)])
        for _ in range(rng.randint(0, 4)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", "x", "Ω", "𝔸"])
        latitude = 30 + rng.randint(0, 9) / 512
        longitude = rng.randint(0, 9) / 512
        columns = {"name": "".join(chars), "latitude": latitude, "longitude": longitude}
        rows.append({"business_id": f"shop{index % 450}", **columns})

    duplicates_df = duplicate_listings(spark, write_tables(tmp_path, businesses=rows))
    assert_rows(duplicates_df, reference_duplicates(rows))


def test_identical_listings_avoid_pairwise_join(spark):
    """A pairwise self-join would produce 10 billion rows."""
    df = spark.range(100_000).selectExpr(
        "string(id) AS business_id",
        "'Shop' AS name",
        "48F AS latitude",
        "11F AS longitude",
    )
    assert_rows(
        find_duplicates(df).drop("business_id").distinct(), [("0", 100_000, 99_999)]
    )


def test_misnamed_fields_are_counted_and_logged(spark, tmp_path, caplog):
    for dataset in DATASETS:
        (tmp_path / f"{dataset.name}.json").touch()
    records = [{"business_id": "", "Date": "x"}, {"date": None, "extra": None}]
    # The truncated JSON line is synthetic test data.
    (tmp_path / "checkin.json").write_text(
        "\n".join([*map(json.dumps, records), "", '{"date": 1'])
    )

    fields_df = check_export_fields(spark, JsonExport(str(tmp_path)))
    assert_rows(
        fields_df.filter("source_table = 'checkins'").drop("source_table"),
        [
            ("business_id", 3, 1, None),
            ("date", 3, 0, "never_filled"),
            ("Date", 3, 1, "undeclared"),
        ],
    )
    tip_fields_df = fields_df.filter("source_table = 'tips'").select(
        "total_rows", "warning"
    )
    assert_rows(tip_fields_df, [(0, "never_filled")] * 5)
    assert "checkins: the field 'Date' is undeclared" in caplog.text


def test_non_null_value_in_last_row_prevents_all_null_warning(spark, caplog):
    df = spark.range(5000).selectExpr(
        "if(id = 4999, 'b', NULL) AS business_id", "NULL AS date"
    )
    warn_on_all_null_fields(df, CHECKIN)
    assert caplog.messages == ["checkins: the field 'date' is never filled"]
