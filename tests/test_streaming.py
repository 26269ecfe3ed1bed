"""Test streaming jobs with restarts and late data, checking final results against reference SQL."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from highstreet.catalog import get_reference_sql
from highstreet.session import session_settings
from highstreet.sources.stored_table import MANIFEST, StoredTable
from highstreet.sources.tables import read_table
from highstreet.streaming import ingest, matching, sessions, totals, windows
from highstreet.streaming.backfill import TableRewrittenError, backfill
from highstreet.streaming.job import read_parquet_stream
from tests.support.building import (
    make_arrow_table,
    at,
    make_feed_line,
    listing,
    load_rows,
    review,
    table,
)
from tests.support.comparing import assert_rows, assert_same_rows, connect_duckdb

JOBS = {
    totals.AuthorScores: totals.stream_user_review_scores,
    totals.CheckinTotals: totals.stream_checkin_stats,
    totals.BusinessLeaderboard: totals.stream_top_businesses_by_reviews,
    windows.CityWindows: windows.stream_city_review_windows,
    matching.UniqueReviews: matching.stream_unique_reviews,
    matching.TipFollowUps: matching.stream_tip_review_matches,
    sessions.WritingSessions: sessions.stream_user_sessions,
    ingest.FeedIngest: ingest.stream_feed_ingest,
}


def deliver_and_process(job, **rows):
    """Add a file to each input directory and run the job until all available data is processed."""
    streams = []
    for name in job.inputs:
        input_dir = Path(job.root).parent / "inbox" / name
        input_dir.mkdir(parents=True, exist_ok=True)
        path = input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(name, rows.get(name, [])), path)
        streams.append(read_parquet_stream(job.spark, str(input_dir), name))
    job.catch_up(*streams)


def list_committed_batches(job):
    return sorted(Path(job.root, "checkpoint", "commits").glob("[0-9]*"))


def delete_last_checkpoint_commit(job):
    """Simulate a failure after a batch's output is written but before its checkpoint commit."""
    last_commit = list_committed_batches(job)[-1]
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("kind", JOBS)
def test_batch_replay_after_restart_is_idempotent(spark, awkward_dir, tmp_path, kind):
    def create_job():
        return kind.for_tables(spark, awkward_dir, str(tmp_path))

    rows = {name: load_rows(awkward_dir, name) for name in kind.inputs}
    for offset in (2, 0, 1):
        deliver_and_process(
            create_job(), **{name: rows[name][offset::3] for name in rows}
        )
        if offset == 0:
            delete_last_checkpoint_commit(create_job())

    assert_same_rows(
        create_job().result(),
        connect_duckdb(awkward_dir),
        get_reference_sql(JOBS[kind]),
    )


def test_backfill_runs_multiple_batches_and_is_idempotent(spark, awkward_dir, tmp_path):
    job = totals.AuthorScores(spark, str(tmp_path))
    initial_rows = backfill(job, awkward_dir).collect()
    assert_rows(backfill(job, awkward_dir), initial_rows)
    assert len(list_committed_batches(job)) == 3


def test_interrupted_backfill_resumes_without_data_loss(spark, awkward_dir, tmp_path):
    job = totals.AuthorScores(spark, str(tmp_path))
    backfill(job, awkward_dir)
    delete_last_checkpoint_commit(job)
    max(Path(job.table.path).glob(f"*/{MANIFEST}")).unlink()

    sql = get_reference_sql(totals.stream_user_review_scores)
    assert_same_rows(backfill(job, awkward_dir), connect_duckdb(awkward_dir), sql)


@pytest.mark.parametrize("file_count", [1, 2, 5])
@pytest.mark.parametrize("kind", JOBS)
def test_file_added_between_runs_is_processed_once(
    spark, awkward_dir, tmp_path, kind, file_count
):
    def add_file(index):
        for name in kind.inputs:
            (tmp_path / f"{name}.parquet").mkdir(exist_ok=True)
            rows = load_rows(awkward_dir, name)[index :: file_count + 1]
            pq.write_table(
                make_arrow_table(name, rows),
                tmp_path / f"{name}.parquet" / f"a {index}",
            )

    def run_backfill():
        job = kind.for_tables(spark, awkward_dir, str(tmp_path / "out"))
        with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
            return backfill(job, str(tmp_path))

    for index in range(file_count):
        add_file(index)
    run_backfill()
    add_file(file_count)
    assert_same_rows(
        run_backfill(), connect_duckdb(awkward_dir), get_reference_sql(JOBS[kind])
    )


def test_state_uses_configured_shuffle_partitions_with_few_files(
    spark, awkward_dir, tmp_path
):
    job = totals.AuthorScores(spark, str(tmp_path))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        backfill(job, awkward_dir)
    assert len(list(Path(job.checkpoint, "state", "0").glob("[0-9]*"))) == 16


def test_backfill_rejects_rewritten_table(spark, awkward_dir, tmp_path):
    job = totals.AuthorScores(spark, str(tmp_path / "out"))
    initial_rows = backfill(job, awkward_dir).collect()
    reviews_df = read_table(spark, awkward_dir, "reviews")
    reviews_df.repartition(4).write.parquet(str(tmp_path / "reviews.parquet"))

    with pytest.raises(TableRewrittenError):
        backfill(job, str(tmp_path))
    assert_rows(job.result(), initial_rows)


@pytest.mark.parametrize("kind", [sessions.WritingSessions, windows.CityWindows])
def test_batch_reads_only_affected_month_partitions(
    spark, awkward_dir, tmp_path, monkeypatch, kind
):
    job = kind.for_tables(spark, awkward_dir, str(tmp_path))
    files_read = []
    reviews = [
        review("r", "u", "b0", date=at(f"2023-{month:02}-15")) for month in range(1, 13)
    ]
    deliver_and_process(job, reviews=reviews)

    def read_spy(parts=None):
        df = StoredTable.read(job.table, parts)
        files_read.append(len(df.inputFiles()))
        return df

    monkeypatch.setattr(job.table, "read", read_spy)
    deliver_and_process(job, reviews=reviews[:2])
    job.result()
    assert files_read == [2, 12 + 2]


def test_session_spans_month_boundary(spark, tmp_path):
    times = [
        "2023-01-31 23:20",
        "2023-01-31 23:50",
        "2023-02-01 00:20",
        "2023-02-01 00:50:01",
    ]
    job = sessions.WritingSessions(spark, str(tmp_path))
    deliver_and_process(
        job, tips=[{"user_id": "u", "date": at(time)} for time in times]
    )

    first, _, third, last = map(at, times)
    assert_rows(job.result(), [("u", first, third, 0, 3), ("u", last, last, 0, 1)])


def test_leaderboard_scans_all_scores_only_when_reserve_is_exhausted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(totals, "RESERVE_FACTOR", 2)
    businesses_df = table(spark, "businesses", *map(listing, "abc"))
    full_scans = []
    job = totals.BusinessLeaderboard(spark, businesses_df, str(tmp_path), k=1)

    def read_spy():
        full_scans.append(1)
        return StoredTable.read(job.scores)

    def process_votes(**votes):
        deliver_and_process(
            job,
            reviews=[
                review("r", "u", key, stars=0.0, cool=votes[key]) for key in votes
            ],
        )
        return job.result().first()["business_id"], len(full_scans)

    monkeypatch.setattr(job.scores, "read", read_spy)
    assert process_votes(a=30, b=20, c=10, unlisted=99) == ("a", 0)
    assert process_votes(a=-25) == ("b", 0)
    assert process_votes(b=-15) == ("c", 1)


def test_late_event_merges_two_sessions(spark, tmp_path):
    def make_events(*times):
        return [{"user_id": "u", "date": at(f"2023-01-01 {time}")} for time in times]

    job = sessions.WritingSessions(spark, str(tmp_path))
    deliver_and_process(job, reviews=make_events("10:00", "11:00", "11:30:01"))
    assert job.result().count() == 3

    deliver_and_process(job, tips=make_events("10:30", "09:45"))
    merged_session = ("u", at("2023-01-01 09:45"), at("2023-01-01 11:00"), 2, 2)
    single_event_session = (
        "u",
        at("2023-01-01 11:30:01"),
        at("2023-01-01 11:30:01"),
        1,
        0,
    )
    assert_rows(job.result(), [merged_session, single_event_session])


def test_leaderboard_is_published_after_each_batch(spark, tmp_path):
    businesses_df = table(spark, "businesses", listing("a"), listing("b"))
    job = totals.BusinessLeaderboard(spark, businesses_df, str(tmp_path), k=1)
    deliver_and_process(
        job, reviews=[review("r1", "u", "a", useful=1), review("r2", "u", "b")]
    )
    assert_rows(job.result(), [(1, "a", 1, 4.0)])

    deliver_and_process(job, reviews=[review("r1", "u", "a", stars=0.0, useful=-2)])
    assert_rows(job.result(), [(1, "b", 1, 3.0)])


def test_ingest_recovers_partially_committed_batch(spark, tmp_path):
    job = ingest.FeedIngest(spark, str(tmp_path))
    tip = {"user_id": "u", "business_id": "b", "date": "2024-01-01 09:00:00"}
    tip["compliment_count"] = "x"
    # The truncated JSON line is synthetic test data.
    deliver_and_process(
        job,
        feed_lines=[
            make_feed_line(1, "tip", tip),
            make_feed_line(2, "tip", '{"user_id": '),
        ],
    )
    delete_last_checkpoint_commit(job)
    next(Path(job.root, "tips").rglob(MANIFEST)).unlink()

    job = ingest.FeedIngest(spark, str(tmp_path))
    deliver_and_process(job)

    delivered_at = at("2024-01-02 10:00")
    expected_tip = ("u", "b", None, at("2024-01-01 09:00"), None, 1, delivered_at)
    assert_rows(job.tables["tip"].read(), [expected_tip])
    assert_rows(
        job.quarantine.read(), [(2, "tip", delivered_at, '{"user_id": ', "rejected")]
    )
