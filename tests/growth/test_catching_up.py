"""Tests that daily reports do not rescan or reshuffle the full history."""

import pytest

from highstreet.features.reviews import score_businesses
from highstreet.operators import joins
from highstreet.plans import catching_up
from highstreet.plans.refresh import refresh_tables
from highstreet.plans.reports import REPORTS
from highstreet.session import session_settings
from highstreet.sources.stored_table import StoredTable
from tests.support.building import at, make_feed_line, listing, review, write_tables
from tests.support.comparing import assert_rows
from tests.support.plans import (
    LARGE_DATA_CONFIG,
    get_physical_plan,
    count_shuffled_rows,
)


def test_read_after_upsert_shuffles_little_more_than_changed_rows(spark, tmp_path):
    def create_df(count: int, value: int):
        return spark.range(count).selectExpr(
            "sha2(string(id), 512) AS key", f"{value} AS value"
        )

    table = StoredTable(spark, str(tmp_path), "key string, value int", ["key"])
    table.replace(create_df(100_000, 0))
    table.commit(create_df(1000, 1))
    with session_settings(spark, LARGE_DATA_CONFIG):
        counts_df = table.read().groupBy("value").count()
        assert count_shuffled_rows(counts_df) < 4000
        assert_rows(counts_df, [(0, 99_000), (1, 1000)])


def test_bloom_filter_join_is_exact_despite_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(joins, "MIN_BYTES_TO_SIFT", 0)
    monkeypatch.setattr(joins, "_SIEVE_WORDS", 1)
    values = [*range(300), 7, 8, None]
    lookup_keys = [*range(0, 400, 7), 7]
    df = spark.createDataFrame(zip(values), "key long")
    keys_df = spark.createDataFrame(zip([*lookup_keys, None]), "key long")
    for how, keep_matches in (("left_semi", True), ("left_anti", False)):
        expected = [
            (value,) for value in values if (value in lookup_keys) == keep_matches
        ]
        assert_rows(joins.bloom_filter_join(df, keys_df, how), expected)


def test_merged_reviews_are_aggregated_before_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "MIN_BYTES_TO_SIFT", 0)
    checkin_times = "2020-01-01 10:00:00", "2020-01-02 10:00:00"
    data_dir = write_tables(
        tmp_path / "data",
        reviews=[
            review(f"r{i % 2000}", "u", "b", date=at("2020-01-01")) for i in range(2100)
        ],
        checkins=[{"business_id": "b", "date": checkin_times[0]}],
        feed_lines=[
            make_feed_line(
                1,
                "review",
                review("r0", "u", "b", stars=5.0, date="2021-01-01 00:00:00"),
            ),
            make_feed_line(
                2,
                "review",
                review("r1", "u", "b", stars=1.0, date="2019-01-01 00:00:00"),
            ),
            make_feed_line(
                3, "checkin", {"business_id": "b", "date": ", ".join(checkin_times)}
            ),
        ],
    )
    tables = refresh_tables(spark, str(tmp_path / "store"), data_dir)

    scores_df = score_businesses(tables["reviews"]).select(
        "total_users_reviewed", "total_stars"
    )
    assert count_shuffled_rows(scores_df) < 100
    assert_rows(scores_df, [(2000, 6002.0)])
    assert_rows(tables["checkins"], [("b", time) for time in checkin_times])


def test_backfill_merges_once_and_reads_only_partial_aggregates(
    spark, tmp_path, monkeypatch
):
    checkin_times = ", ".join(f"2020-01-01 10:00:{second:02d}" for second in range(60))
    data_dir = write_tables(
        tmp_path / "data",
        reviews=[review(f"r{i}", "u", "b") for i in range(500)],
        checkins=[{"business_id": "b", "date": checkin_times}],
        feed_lines=[
            make_feed_line(day, "review", review(f"n{day}", "u", "b"), day)
            for day in (2, 3, 4)
        ],
    )
    input_counts = []
    write_reports = catching_up.write_reports

    def spy_write_reports(session, inputs, root):
        input_counts.append(inputs["reviews"].count() + inputs["checkins"].count())
        write_reports(session, inputs, root)

    monkeypatch.setattr(catching_up, "write_reports", spy_write_reports)
    history_df = catching_up.backfill_reports(spark, data_dir, str(tmp_path))

    assert len(list(tmp_path.glob("store/reviews/*.merge"))) == 1
    assert len(input_counts) == 3 and max(input_counts) < 10
    assert get_physical_plan(history_df).count("FileScan csv") == 3 * len(REPORTS)


@pytest.mark.parametrize("min_bytes_to_sift", [0, joins.MIN_BYTES_TO_SIFT])
def test_backfill_matches_daily_merges(spark, tmp_path, monkeypatch, min_bytes_to_sift):
    old, mid, new = (f"{year}-01-01 10:00:00" for year in (2019, 2021, 2023))
    snapshot = {
        "businesses": [
            listing("a"),
            listing("a"),
            listing("b"),
            listing("c"),
            listing(None),
        ],
        "site_users": [
            *[{"user_id": "u", "friends": "x, y"}] * 2,
            {"user_id": "v"},
            {},
        ],
        "reviews": [
            *[review("moved", "u", "a", date=at(mid))] * 2,
            review("kept", None, "b", date=at(mid), cool=None),
            review("undated", "v", "c"),
            review("adrift", "w", None),
            review(None, "u", "a"),
        ],
        "checkins": [
            {"business_id": "a", "date": f"{mid}, {mid}, x"},
            {"date": mid},
            {},
        ],
    }
    change_events = [
        ("review", review("kept", "u", "a", stars=5.0, date=old), 2),
        ("review", review("early", "v", "a", stars=4.0, date=new), 2),
        ("checkin", {"business_id": "b", "date": mid}, 2),
        ("user", {"user_id": "w", "friends": "x, y, z"}, 2),
        ("review", review("early", "u", "b", stars=1.0, date=old), 3),
        ("review", review("moved", "w", "b", stars=None, date=mid), 3),
        ("review", review("undated", None, None), 3),
        ("business", listing("a", is_open=0), 3),
        ("business", listing("a", name="Renamed"), 3),
        ("checkin", {"business_id": "a", "date": f"{old}, {mid}"}, 3),
        # Synthetic example of a truncated JSON line.
        ("user", '{"user_id": "u", "fri', 3),
        ("review", review("moved", "u", "c", useful=-2, date=new), 5),
        ("review", review("early", "u", "c", stars=2.0, date=mid), 5),
        ("business", listing("a", categories=None), 5),
        ("business", listing(None), 5),
        ("checkin", {"business_id": "b", "date": f"{mid}, {new}"}, 5),
        ("user", {"user_id": "w"}, 5),
    ]
    lines = [make_feed_line(i, *event) for i, event in enumerate(change_events)]
    data_dir = write_tables(tmp_path / "data", **snapshot, feed_lines=lines)
    root = str(tmp_path / "at-once")
    with monkeypatch.context() as patch:
        patch.setattr(joins, "MIN_BYTES_TO_SIFT", min_bytes_to_sift)
        catching_up.catch_up(spark, root, data_dir)

    days = catching_up.list_published_days(spark, root)
    assert [day.day for day in days] == [2, 3, 5]
    for day in days:
        daily_tables = refresh_tables(spark, str(tmp_path / "daily"), data_dir, day)
        for report in REPORTS:
            expected = report.rank(
                *(daily_tables[name] for name in report.tables)
            ).collect()
            assert (
                expected
                and report.read(spark, f"{root}/days/{day}").collect() == expected
            )
    for name, df in refresh_tables(spark, f"{root}/store", data_dir).items():
        assert sorted(map(repr, df.collect())) == sorted(
            map(repr, daily_tables[name].collect())
        )


def test_previous_position_is_best_rank_of_same_id_in_previous_run(spark, tmp_path):
    for day, ids in {
        "02": ["a", "", "b", "a"],
        "03": ["", "a"],
        "07": ["b", "a"],
    }.items():
        for report in REPORTS:
            report_dir = tmp_path / "days" / f"2024-01-{day}" / report.folder
            report_dir.mkdir(parents=True)
            (report_dir / "part-0.csv").write_text(
                "".join(f"{entity_id},name\n" for entity_id in ids)
            )

    history_df = catching_up.read_rank_history(spark, str(tmp_path)).filter(
        "day(run_date) > 2"
    )
    ranks_df = history_df.selectExpr("day(run_date)", "entity_id", "previous_position")
    assert_rows(
        ranks_df,
        [(3, None, None), (3, "a", 1), (7, "b", None), (7, "a", 2)] * len(REPORTS),
    )
