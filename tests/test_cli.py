"""End-to-end CLI tests, from JSON Lines input to results. All records are synthetic."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from highstreet.catalog import find_jobs
from highstreet.cli import main
from highstreet.plans.reports import REVIEW_REPORT, USER_REPORT
from highstreet.session import session_settings
from highstreet.sources.tables import read_table
from tests.support.building import make_arrow_table, at, listing, review
from tests.support.comparing import assert_rows

EVENT_TIMESTAMP = "2023-05-01 12:00:00"


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr("highstreet.cli.build_session", lambda: spark)
    return lambda *args: main([str(arg) for arg in args])


def write_lines(output_dir: Path, prefix: str = "", **datasets: list[dict]) -> Path:
    output_dir.mkdir()
    for name, records in datasets.items():
        (output_dir / f"{prefix}{name}.json").write_text(
            "\n".join(map(json.dumps, records))
        )
    return output_dir


@pytest.fixture
def export_options(tmp_path):
    export_dir = write_lines(
        tmp_path / "export",
        prefix="site_",
        business=[listing("b")],
        user=[{"user_id": "u", "friends": "v, w", "joined": "2020-01-01 00:00:00"}],
        review=[review("r", "u", "b", date=EVENT_TIMESTAMP)],
        checkin=[{"business_id": "b", "date": EVENT_TIMESTAMP}],
        tip=[{"user_id": "u", "business_id": "b", "date": "unknown"}],
    )
    return [
        "--input",
        export_dir,
        "--file-prefix",
        "site_",
        "--sign-up-field",
        "joined",
    ]


@pytest.mark.parametrize("is_scheduled", [False, True])
def test_builds_reports_from_export(spark, run, export_options, tmp_path, is_scheduled):
    command = ["publish", "--working", tmp_path / "work"] if is_scheduled else ["daily"]
    output_dir = str(tmp_path / "reports")

    run(*command, *export_options, "--output", output_dir)

    assert USER_REPORT.read(spark, output_dir).first()[:4] == (
        "u",
        None,
        "2020-01-01 00:00:00",
        2,
    )
    assert_rows(
        REVIEW_REPORT.read(spark, output_dir),
        [("b", "Shop", None, None, 1, 40.0, 1, 3.0)],
    )


def test_runs_jobs_and_sql_on_imported_data(
    spark, run, export_options, tmp_path, capsys
):
    data_dir = tmp_path / "data"
    result_dir = tmp_path / "result"
    run("import", *export_options, "--data", data_dir)
    assert_rows(
        read_table(spark, data_dir, "reviews").select("date"), [(at(EVENT_TIMESTAMP),)]
    )
    assert_rows(
        read_table(spark, data_dir, "tips").select("user_id", "date"), [("u", None)]
    )

    run(
        "run",
        "top_users_by_friends",
        "--data",
        data_dir,
        "--output",
        tmp_path,
        "--result",
        result_dir,
    )
    assert_rows(
        spark.read.parquet(str(result_dir)), USER_REPORT.read(spark, tmp_path).collect()
    )

    run(
        "sql",
        "SELECT name FROM businesses JOIN reviews USING (business_id)",
        "--data",
        data_dir,
    )
    assert "Shop" in capsys.readouterr().out


def test_receive_assigns_ordered_line_ids_and_is_idempotent(spark, run, tmp_path):
    data_dir = tmp_path / "data"
    records = [{"business_id": "b", "review_count": i} for i in range(300)]
    first_dir = write_lines(tmp_path / "first", business=records[:200])
    second_dir = write_lines(
        tmp_path / "second", business=records[200:250], tip=records[250:]
    )

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        for input_dir, day in ((first_dir, 2), (second_dir, 3), (first_dir, 2)):
            run(
                "receive",
                "--input",
                input_dir,
                "--data",
                data_dir,
                "--delivered-at",
                f"2024-01-0{day}",
            )

    lines = sorted(read_table(spark, data_dir, "feed_lines").collect())
    assert len({line["line_id"] for line in lines}) == 300
    assert [json.loads(line["line"]) for line in lines] == records
    assert lines[-1][1:3] == ("tip", at("2024-01-03"))


def test_receive_completes_partially_ingested_delivery(spark, run, tmp_path):
    input_dir = write_lines(
        tmp_path / "day", tip=[{"compliment_count": n} for n in range(100)]
    )
    command = [
        "receive",
        "--input",
        input_dir,
        "--data",
        tmp_path,
        "--delivered-at",
        "2024-01-02",
    ]
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "30"}):
        run(*command)
    expected = read_table(spark, tmp_path, "feed_lines").collect()

    min(tmp_path.glob("feed_lines.parquet/delivered_at=*/dataset=tip/part-*")).unlink()
    run(*command)

    assert_rows(read_table(spark, tmp_path, "feed_lines"), expected)


def test_receive_rejects_directory_without_datasets(run, tmp_path):
    with pytest.raises(FileNotFoundError):
        run(
            "receive",
            "--input",
            tmp_path,
            "--data",
            tmp_path,
            "--delivered-at",
            "2024-01-02",
        )


def test_follow_resumes_backfilled_job_from_inbox(spark, run, tmp_path):
    inbox_dir = tmp_path / "inbox"
    result_dir = tmp_path / "result"
    (inbox_dir / "checkins").mkdir(parents=True)
    for path, dates in (
        (tmp_path / "checkins.parquet", "2, 3"),
        (inbox_dir / "checkins/new", "1"),
    ):
        pq.write_table(
            make_arrow_table("checkins", [{"business_id": "b", "date": dates}]), path
        )
    dir_options = ["--data", tmp_path, "--output", tmp_path / "kept"]

    run("run", "stream_checkin_stats", *dir_options)
    run(
        "follow",
        "checkin_totals",
        *dir_options,
        "--inbox",
        inbox_dir,
        "--result",
        result_dir,
    )

    assert_rows(spark.read.parquet(str(result_dir)), [("b", 3, "3", "1")])


def test_every_job_is_listed(run, capsys):
    run("jobs")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        find_jobs()
    )
