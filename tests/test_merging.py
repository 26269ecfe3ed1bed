"""Tests that merges give the same tables for out-of-order, replayed or interrupted deliveries."""

from pathlib import Path

import pytest

from highstreet.catalog import get_reference_sql
from highstreet.feed.checkin_log import CheckinLog, merge_checkins
from highstreet.feed.running_scores import RunningScores, incremental_review_scores
from highstreet.feed.status_history import StatusHistory, business_status_history
from highstreet.feed.upserts import (
    CurrentBusinesses,
    CurrentReviews,
    upsert_businesses,
    upsert_reviews,
    upsert_users,
)
from highstreet.plans import catching_up
from highstreet.plans.refresh import refresh_reports
from highstreet.plans.reports import CHECKIN_REPORT, REVIEW_REPORT, USER_REPORT
from highstreet.sources.leases import FolderBusyError
from highstreet.sources.schemas import BUSINESSES_SCHEMA, TABLE_SCHEMAS
from highstreet.sources.stored_table import MANIFEST
from tests.support.building import (
    at,
    make_feed_line,
    listing,
    load_rows,
    review,
    table,
    write_tables,
)
from tests.support.comparing import assert_rows, assert_same_rows, connect_duckdb

MERGE_JOBS = [
    upsert_businesses,
    upsert_users,
    upsert_reviews,
    business_status_history,
    merge_checkins,
    incremental_review_scores,
]


def simulate_crash_before_commit(store_dir: Path) -> None:
    max(
        store_dir.rglob(MANIFEST), key=lambda manifest: manifest.stat().st_mtime_ns
    ).unlink()


@pytest.mark.parametrize("job", MERGE_JOBS)
def test_merge_handles_late_replayed_and_interrupted_deliveries(
    spark, awkward_dir, tmp_path, job
):
    tables = {name: load_rows(awkward_dir, name) for name in TABLE_SCHEMAS}
    store_dir = tmp_path / "store"

    def run_job_for_days(*days):
        lines = [
            line for line in tables["feed_lines"] if line["delivered_at"].day in days
        ]
        input_dir = tmp_path / "-".join(map(str, days))
        return job(
            spark,
            write_tables(input_dir, **tables | {"feed_lines": lines}),
            str(store_dir),
        )

    run_job_for_days(6, 3)
    run_job_for_days(2)
    simulate_crash_before_commit(store_dir)
    result_df = run_job_for_days(5, 2, 4, 6)

    assert_same_rows(result_df, connect_duckdb(awkward_dir), get_reference_sql(job))


@pytest.mark.parametrize(
    "kind", [CurrentReviews, CheckinLog, StatusHistory, RunningScores]
)
def test_only_new_late_or_completed_deliveries_are_parsed(
    spark, tmp_path, monkeypatch, kind
):
    merger = kind(spark, str(tmp_path / "store"))
    parsed_line_ids = []

    def merge_spy(lines_df, **metadata):
        parsed_line_ids.append(sorted(row["line_id"] for row in lines_df.collect()))
        kind.merge(merger, lines_df, **metadata)

    monkeypatch.setattr(merger, "merge", merge_spy)
    for days in ([3, 4], [3, 4], [3, 4, 2], [3, 4, 2, 4]):
        lines = [
            make_feed_line(line_id, kind.dataset.name, {}, day)
            for line_id, day in enumerate(days)
        ]
        merger.refresh(
            write_tables(
                tmp_path / "data", feed_lines=[*lines, make_feed_line(9, "tip", {})]
            )
        )
    assert parsed_line_ids == [[0, 1], [2], [1, 3]]


@pytest.mark.parametrize(
    "job", [upsert_businesses, merge_checkins, incremental_review_scores]
)
def test_new_export_triggers_reload_and_delivery_replay(
    spark, awkward_dir, tmp_path, job
):
    tables = {name: load_rows(awkward_dir, name) for name in TABLE_SCHEMAS}
    old_export = {
        name: [*rows[:20], {"business_id": "gone"}] for name, rows in tables.items()
    }
    data_dir = tmp_path / "data"
    store_dir = str(tmp_path / "store")

    job(
        spark,
        write_tables(data_dir, **old_export | {"feed_lines": tables["feed_lines"]}),
        store_dir,
    )
    result_df = job(spark, write_tables(data_dir, **tables), store_dir)
    assert_same_rows(result_df, connect_duckdb(awkward_dir), get_reference_sql(job))


def test_backfill_resumes_after_failure_and_rejects_concurrent_runs(
    spark, tmp_path, monkeypatch
):
    export = {
        "businesses": [listing("a"), listing("b")],
        "reviews": [review("r1", "u", "a", stars=2.0)],
    }
    deliveries = [
        make_feed_line(1, "tip", {}, day=2),
        make_feed_line(2, "review", review("r2", "u", "b", stars=1.0), day=3),
        make_feed_line(3, "review", review("r3", "u", "b", stars=5.0), day=5),
    ]
    data_dir = write_tables(tmp_path / "data", **export, feed_lines=deliveries)
    store_dir = str(tmp_path / "kept")
    original_move = catching_up.move

    def fail_on_second_day(session, staging_path, target_path):
        with pytest.raises(FolderBusyError):
            catching_up.catch_up(spark, store_dir, data_dir)
        if target_path.endswith("03"):
            raise OSError("stopped")
        original_move(session, staging_path, target_path)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(catching_up, "move", fail_on_second_day)
        catching_up.catch_up(spark, store_dir, data_dir)
    assert [day.day for day in catching_up.list_published_days(spark, store_dir)] == [2]

    expected = [(2, 1, "a", 3.0, None), (3, 1, "a", 3.0, 1), (3, 2, "b", 2.0, None)]
    expected += [(5, 1, "b", 8.0, 2), (5, 2, "a", 3.0, 1)]
    for _ in range(2):
        history_df = catching_up.backfill_reports(spark, data_dir, store_dir)
        assert_rows(
            history_df.selectExpr("day(run_date)", *history_df.columns[2:]), expected
        )


def test_business_upsert_fully_replaces_all_matching_rows(spark, tmp_path):
    merger = CurrentBusinesses(spark, str(tmp_path))
    merger.load(table(spark, "businesses", *[listing("a"), listing("b")] * 2))
    record = {"business_id": "a", "hours": {"Monday": "9:0-10:0"}}
    merger.merge(table(spark, "feed_lines", make_feed_line(7, "business", record)))

    stored_df = merger.table.read()
    assert stored_df.columns[:14] == BUSINESSES_SCHEMA.names
    updated_df = stored_df.filter("business_id = 'a'").select(
        "name", "hours", "source_line_id"
    )
    assert_rows(updated_df, [(None, {"Monday": "9:0-10:0"}, 7)])
    assert stored_df.filter("business_id = 'b'").count() == 2


def test_merge_writes_only_reviews_that_supersede_stored_rows(spark, tmp_path):
    merger = CurrentReviews(spark, str(tmp_path))
    exported = [
        review(id_, "u", "b", date=at("2023-06-01"))
        for id_ in ("edited", "kept", "idle")
    ]
    merger.load(table(spark, "reviews", *exported))
    lines_df = table(
        spark,
        "feed_lines",
        make_feed_line(
            1, "review", {"review_id": "edited", "date": "2023-06-01 00:00:00"}
        ),
        make_feed_line(
            2, "review", {"review_id": "kept", "date": "2023-05-31 23:59:59"}
        ),
    )

    merger.merge(lines_df)
    assert_rows(merger.table.read_last_commit().select("review_id"), [("edited",)])
    merger.merge(lines_df)
    assert merger.table.read_last_commit().isEmpty()


def test_delivery_updates_all_three_reports(spark, tmp_path):
    old_ts = "2023-01-01 10:00:00"
    new_ts = "2024-01-01 10:00:00"
    latest_ts = "2024-01-01 11:00:00"
    export = {
        "businesses": [listing("a"), listing("b", is_open=0), {}],
        "site_users": [{"user_id": "u", "friends": "x, y"}, {"user_id": "v"}, {}],
        "reviews": [review("r1", "u", "a"), review("r2", "v", "b", stars=1.0), {}] * 2,
        "checkins": [
            {"business_id": id_, "date": f"{old_ts}, {old_ts}, unknown"} for id_ in "ab"
        ],
    }
    delivery = [
        make_feed_line(1, "business", listing("b")),
        make_feed_line(2, "user", {"user_id": "v", "friends": "x, y, z"}),
        make_feed_line(3, "review", review("r2", "v", "b", stars=5.0, date=new_ts)),
        make_feed_line(
            4,
            "checkin",
            {"business_id": "b", "date": f"{old_ts}, {new_ts}, {latest_ts}"},
        ),
    ]
    store_dir = str(tmp_path / "store")

    def assert_rankings(data_dir, *rankings):
        expected = [
            (report.folder, position, *entry)
            for report, ranking in zip(
                (USER_REPORT, CHECKIN_REPORT, REVIEW_REPORT), rankings
            )
            for position, entry in enumerate(ranking.items(), 1)
        ]
        assert_rows(refresh_reports(spark, data_dir, store_dir), expected)

    before_dir = write_tables(tmp_path / "before", **export)
    assert_rankings(before_dir, {"u": 2, "v": -1}, {"a": 1}, {"a": 4, "b": 2})
    after_dir = write_tables(tmp_path / "after", **export, feed_lines=delivery)
    assert_rankings(after_dir, {"v": 3, "u": 2}, {"b": 3, "a": 1}, {"b": 6, "a": 4})
    assert CHECKIN_REPORT.read(spark, store_dir).first()[-2:] == (latest_ts, old_ts)
