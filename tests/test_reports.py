"""Test the reports, the daily jobs that write them, and the exports."""

import csv
import itertools
import logging
from contextlib import nullcontext
from pathlib import Path

import pytest

from highstreet.plans import exports, publishing, reports
from highstreet.plans.daily import run_daily_job, stage_inputs
from highstreet.plans.publishing import publish_daily_reports
from highstreet.plans.reports import CHECKIN_REPORT, REPORTS, REVIEW_REPORT, USER_REPORT
from highstreet.session import session_settings
from highstreet.sources.json_lines import JsonExport
from highstreet.sources.leases import FolderBusyError
from highstreet.sources.schemas import BUSINESS, DATASETS
from highstreet.sources.tables import read_table, read_tables
from tests.support.building import listing, review, table
from tests.support.comparing import assert_rows
from tests.support.plans import LARGE_DATA_CONFIG, get_physical_plan


def read_folder_contents(root) -> dict[str, str]:
    """Return the concatenated part files of each folder under ``root``, skipping ``_*`` folders."""
    return {
        folder.name: "".join(part.read_text() for part in sorted(folder.glob("part-*")))
        for folder in Path(root).glob("[!_]*")
    }


@pytest.fixture(scope="module")
def export(spark, awkward_dir, tmp_path_factory):
    """Export the edge-case tables as JSON Lines with non-default file and field names."""
    export = JsonExport(str(tmp_path_factory.mktemp("export")), "site_", "joined")
    for dataset in DATASETS:
        export.write(
            read_table(spark, awkward_dir, dataset.table).repartition(3), dataset
        )
        # Add synthetic corrupt records.
        Path(export.path(dataset), "part-broken.json").write_text(
            '{"business_id": "b\n\nstopped\n'
        )
    return export


@pytest.fixture(scope="module")
def expected_reports(spark, awkward_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("from-tables"))
    reports.top_users_by_friends(spark, awkward_dir, root)
    reports.top_businesses_by_checkins(spark, awkward_dir, root)
    reports.top_businesses_by_reviews(spark, awkward_dir, root)
    return read_folder_contents(root)


@pytest.fixture
def stale(tmp_path):
    """Create an output folder with placeholder reports that simulate a previous run."""
    for report in REPORTS:
        (tmp_path / "published" / report.folder).mkdir(parents=True)
        (tmp_path / "published" / report.folder / "part-0.csv").write_text("stale\n")
    return str(tmp_path / "published")


def test_checkin_report_business_rules(spark):
    rows = [
        listing("exactly 40 hours"),
        listing("40 hours over two rows", hours={"Monday": "0:0-20:0"}),
        listing("40 hours over two rows", hours={"Monday": "22:0-2:0"}, is_open=0),
        listing("a minute short", hours={"Monday": "0:0-20:0", "Sunday": "0:1-20:0"}),
        listing("closed", is_open=0),
        listing("malformed hours", hours={"Monday": "closed"}),
        listing("only false", attributes={"WiFi": "False"}),
        listing("no categories", categories=None),
    ]
    checkin_rows = [{"business_id": row["business_id"], "date": ""} for row in rows]
    businesses = table(spark, "businesses", *rows, listing("null list"))
    checkins = table(spark, "checkins", *checkin_rows, {"business_id": "null list"})

    ranked = reports.most_visited_businesses(businesses, checkins)

    assert ranked.select(
        "business_id", "total_business_hours", "check_in_count"
    ).collect() == [
        ("40 hours over two rows", 40, 2),
        ("exactly 40 hours", 40, 1),
    ]


def test_review_report_business_rules(spark):
    businesses = table(
        spark,
        "businesses",
        listing("no score"),
        listing("closed", is_open=0, hours={"Monday": "closed"}),
        listing("repeated", name=None),
        listing("repeated", name="Z"),
        listing("no hours", hours={}),
    )
    reviews = table(
        spark,
        "reviews",
        review("r1", "u", "no score", cool=None),
        review("r2", "u", "closed", useful=2),
        *[review("r3", "u", "repeated")] * 2,
        review("r4", "u", "no hours"),
    )
    columns = [
        "business_id",
        "name",
        "total_users_reviewed",
        "total_rate_value_received",
    ]
    expected = [
        ("repeated", "Z", 1, 6),
        ("repeated", None, 1, 6),
        ("closed", "Shop", 1, 5),
    ]
    expected.append(("no score", "Shop", 1, None))

    for k in (1, 20):
        ranked = reports.best_reviewed_businesses(businesses, reviews, k)
        assert ranked.select(columns).collect() == expected[:k]


def test_user_report_business_rules(spark):
    friends = {
        "empty": "",
        "none": "None",
        "two": "a, b",
        "null": None,
        "silent": "a, b, c",
    }
    users = [
        {"user_id": user, "friends": friend_ids} for user, friend_ids in friends.items()
    ]
    reviews = [
        review("r", user, "b")
        for user in ("empty", "none", "two", "two", "null", "other")
    ]

    ranked = reports.best_connected_users(
        table(spark, "site_users", *users), table(spark, "reviews", *reviews)
    ).select("user_id", "friends_number", "total_review_counts")

    assert ranked.collect() == [
        ("two", 2, 2),
        ("empty", 1, 1),
        ("none", 1, 1),
        ("null", -1, 1),
    ]


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.folder)
def test_report_plan_avoids_global_sorts_and_python_udfs(spark, sample_dir, report):
    with session_settings(spark, LARGE_DATA_CONFIG):
        ranked = report.rank(*read_tables(spark, sample_dir, *report.tables))
        plan = get_physical_plan(ranked)

    assert ", ".join(map(" ".join, ranked.dtypes)) == report.columns
    assert "TakeOrderedAndProject" in plan
    assert plan.count("FileScan") <= 3
    for forbidden in ("Python", "rangepartitioning", "collect_list", "text:string"):
        assert forbidden not in plan


def test_report_file_matches_returned_rows_in_order_without_header(
    spark, awkward_dir, stale
):
    rows = reports.top_users_by_friends(spark, awkward_dir, stale).collect()
    written = USER_REPORT.read(spark, stale).collect()

    def trim_if_string(value):
        return value.strip() if isinstance(value, str) else value

    assert len(rows) == 50
    assert written == [tuple(map(trim_if_string, row)) for row in rows]


def test_daily_job_overwrites_reports(spark, export, expected_reports, stale, caplog):
    with caplog.at_level(logging.INFO, logger="highstreet"):
        run_daily_job(spark, export, f"file://{stale}")

    assert read_folder_contents(stale) == expected_reports
    ids = [row["business_id"] for row in export.read(spark, BUSINESS).collect()]
    assert f"{len(ids)} rows, {len(set(ids) - {None})} distinct ids" in caplog.text
    assert "latitude: float" in caplog.text


def test_failed_attempt_publishes_nothing_and_retry_publishes_all_reports(
    spark, export, expected_reports, stale, tmp_path
):
    inputs = read_folder_contents(export.root)
    before = read_folder_contents(stale)
    written = []

    def fail_after_first_report(report):
        written.append((report, read_folder_contents(stale) == before))
        if len(written) == 1:
            raise OSError("stopped")

    publish_daily_reports(
        spark, export, str(tmp_path / "work"), stale, 1, 0, fail_after_first_report
    )

    expected_order = [USER_REPORT, USER_REPORT, CHECKIN_REPORT, REVIEW_REPORT]
    assert written == [(report, True) for report in expected_order]
    assert read_folder_contents(stale) == expected_reports
    assert read_folder_contents(export.root) == inputs


@pytest.mark.parametrize("is_damaged", [False, True])
def test_retry_reuses_only_intact_reports_from_same_run(
    spark, export, expected_reports, stale, tmp_path, monkeypatch, is_damaged
):
    work_dir = tmp_path / "work"
    written = []
    write_report = publishing.write_report
    for report in REPORTS:
        report.write(spark.range(1), str(work_dir))
    failure_flags = iter([False, True])

    def write_report_spy(report, *args):
        written.append(report)
        write_report(report, *args)

    def fail_after_second_report(_):
        if next(failure_flags, False):
            if is_damaged:
                next((work_dir / USER_REPORT.folder).glob("part-*")).write_text("")
            raise OSError("stopped")

    monkeypatch.setattr(publishing, "write_report", write_report_spy)
    publish_daily_reports(
        spark, export, str(work_dir), stale, 1, 0, fail_after_second_report
    )

    assert written == [
        USER_REPORT,
        CHECKIN_REPORT,
        *[USER_REPORT] * is_damaged,
        REVIEW_REPORT,
    ]
    assert read_folder_contents(stale) == expected_reports


def test_previous_reports_are_preserved_when_retry_fails(spark, stale, tmp_path):
    before = read_folder_contents(stale)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        publish_daily_reports(
            spark, str(tmp_path / "absent"), str(tmp_path / "work"), stale, 1, 0
        )
    assert read_folder_contents(stale) == before


@pytest.mark.parametrize("failing_step", range(10))
def test_publish_is_all_or_nothing_when_any_step_fails(
    spark, stale, tmp_path, monkeypatch, failing_step
):
    for report in REPORTS:
        (tmp_path / report.folder).mkdir()
        (tmp_path / report.folder / "part-0.csv").write_text("fresh\n")
    step_counter = itertools.count()

    def inject_failure(func):
        def wrapper(*args):
            if next(step_counter) == failing_step:
                raise OSError("stopped")
            func(*args)

        return wrapper

    monkeypatch.setattr(reports, "write_csv", inject_failure(reports.write_csv))
    monkeypatch.setattr(publishing, "move", inject_failure(publishing.move))
    should_fail = failing_step < 3 * len(REPORTS)
    with pytest.raises(OSError, match="stopped") if should_fail else nullcontext():
        publishing.publish_reports(spark, str(tmp_path), stale)

    prefixes = [text[:5] for text in read_folder_contents(stale).values()]
    assert prefixes == ["stale" if should_fail else "fresh"] * 3


def test_concurrent_run_is_rejected(spark, export, stale, tmp_path):
    before = read_folder_contents(stale)

    def start_concurrent_run(_):
        with pytest.raises(FolderBusyError):
            publish_daily_reports(spark, export, str(tmp_path / "other"), stale, 1, 0)
        assert read_folder_contents(stale) == before

    publish_daily_reports(
        spark, export, str(tmp_path / "work"), stale, 0, 0, start_concurrent_run
    )
    assert read_folder_contents(stale) != before


def test_all_null_field_logs_warning(spark, export, caplog):
    stage_inputs(spark, export)
    assert "never filled" not in caplog.text
    stage_inputs(spark, JsonExport(export.root, export.file_prefix))
    warnings = [
        record.message for record in caplog.records if record.levelno == logging.WARNING
    ]
    assert warnings == ["site_users: the field 'member_since' is never filled"]


def test_business_directory_preserves_leading_byte_order_mark(spark, tmp_path):
    exports.write_directory(
        table(spark, "businesses", listing("\ufeffa", city="")), str(tmp_path)
    )
    actual = exports.read_directory(spark, str(tmp_path))
    assert_rows(
        actual.select("business_id", "city", "stars"), [("\ufeffa", None, None)]
    )


def test_business_directory_is_standard_csv_and_overwritten_on_rerun(
    spark, awkward_dir, tmp_path
):
    exports.export_businesses_csv(spark, awkward_dir, str(tmp_path))
    rows = exports.export_businesses_csv(spark, awkward_dir, str(tmp_path)).collect()

    records = csv.reader(
        read_folder_contents(tmp_path)["businesses.csv"].splitlines(keepends=True)
    )
    assert [record[1] for record in records] == [row["name"] or "" for row in rows]


def test_every_checkin_entry_is_written_as_event_or_quarantined(spark, tmp_path):
    previous = table(
        spark, "checkins", {"business_id": "old", "date": "1999-01-01 00:00:00, x"}
    )
    timestamps = "2020-01-01 10:00:00,2021-01-01 10:00:00, 2021-02-30 10:00:00,"
    checkins = table(
        spark,
        "checkins",
        {"business_id": "a", "date": timestamps},
        {"date": "2020-01-01 10:00:00"},
        {"business_id": "b"},
    )
    for batch in (previous, checkins):
        exports.write_checkin_events(batch, str(tmp_path))

    years = sorted(folder.name for folder in tmp_path.glob("events/year=*"))
    assert years == ["year=2020", "year=2021"]
    assert exports.read_checkin_events(spark, str(tmp_path)).count() == 2
    assert_rows(
        spark.read.parquet(str(tmp_path / "quarantine")),
        [
            ("a", "2021-02-30 10:00:00", "malformed"),
            ("a", "", "malformed"),
            (None, "2020-01-01 10:00:00", "missing_id"),
        ],
    )
