"""Test readers, writers, stored tables and scratch storage."""

import itertools
import json
import time
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from highstreet.session import session_settings
from highstreet.sources import leases, stored_table
from highstreet.sources.csv_files import BACKSLASH, DOUBLED_QUOTE, read_csv, write_csv
from highstreet.sources.json_lines import JsonExport
from highstreet.sources.leases import FolderBusyError, sole_writer
from highstreet.sources.schemas import BUSINESS, CHECKIN, TIP
from highstreet.sources.scratch import MaterializedTable, get_scratch_root
from highstreet.sources.stored_table import StoredTable
from highstreet.sources.tables import register_views
from highstreet.sources.versions import get_latest_version_path, new_version
from tests.support.building import at, table
from tests.support.comparing import assert_rows

SCHEMA = "key string, value int"


def rows(spark, **values):
    columns = {"key": list(values), "value": list(values.values())}
    return spark.createDataFrame(pa.table(columns), SCHEMA)


@pytest.mark.parametrize("escape", [BACKSLASH, DOUBLED_QUOTE])
def test_csv_round_trips_special_character_combinations(spark, tmp_path, escape):
    texts = [
        "".join(characters)
        for length in range(5)
        for characters in itertools.product('a,"\\\n #é', repeat=length)
    ]
    schema = "first string, number int, last string"
    df = spark.createDataFrame(
        [(text, n, text) for n, text in enumerate(texts)], schema
    )
    write_csv(df, str(tmp_path / "out"), escape)

    trimmed = [text.strip() or None for text in texts]
    expected = [(text, number, text) for number, text in enumerate(trimmed)]
    assert_rows(read_csv(spark, str(tmp_path / "out"), schema, escape), expected)


def test_truncated_json_line_is_read_as_null_row(spark, tmp_path):
    line = '{"business_id":"b","stars":4.5,"attributes":{"a":"x","b":null,"c":{"d":true}},"name":""}'
    (tmp_path / "business.json").write_text(
        "\n".join(line[:end] for end in range(1, len(line)))
    )
    actual = JsonExport(str(tmp_path)).read(spark, BUSINESS)
    assert_rows(actual, [[None] * 14] * (len(line) - 1))


def test_long_checkin_list_is_read_without_truncation(spark, tmp_path):
    timestamps = ", ".join(["2020-01-01 10:00:00"] * 1_100_000)
    (tmp_path / "checkin.json").write_text(
        json.dumps({"business_id": "a", "date": timestamps})
    )
    actual = JsonExport(str(tmp_path)).read(spark, CHECKIN)
    assert_rows(
        actual.select("business_id", F.length("date")), [("a", len(timestamps))]
    )


def test_timestamps_are_exported_in_source_format(spark, tmp_path):
    export = JsonExport(str(tmp_path))
    export.write(
        table(spark, "tips", {"text": "a\nb", "date": at("2021-03-14 02:30")}), TIP
    )
    assert_rows(
        export.read(spark, TIP), [(None, None, "a\nb", "2021-03-14 02:30:00", None)]
    )


def test_tables_can_be_queried_as_views(spark, awkward_dir):
    register_views(spark, awkward_dir)
    assert spark.sql("SELECT * FROM businesses WHERE business_id IS NULL").count() > 0


def test_commit_replaces_all_existing_rows_with_matching_keys(spark, tmp_path):
    stored = StoredTable(spark, str(tmp_path), SCHEMA, ["key"])
    assert stored.read().collect() == []
    stored.replace(rows(spark, a=1, b=1, c=1).union(rows(spark, a=0, c=0)))
    stored.commit(rows(spark, a=2, d=2))
    stored.commit(rows(spark, d=3).union(rows(spark, d=4)), "latest")

    assert_rows(
        stored.read(), [("a", 2), ("b", 1), ("c", 0), ("c", 1), ("d", 3), ("d", 4)]
    )
    assert stored.last_label() == "latest"


def test_failed_commit_leaves_table_unchanged(spark, tmp_path):
    stored = StoredTable(spark, str(tmp_path), SCHEMA)
    stored.commit(rows(spark, a=1))
    with pytest.raises(Exception, match="lost"):
        stored.commit(
            rows(spark, b=2).withColumn("value", F.raise_error("lost")), "failed"
        )
    assert_rows(stored.read(), [("a", 1)])

    stored.commit(rows(spark, b=2), "failed")
    assert_rows(StoredTable(spark, str(tmp_path), SCHEMA).read(), [("a", 1), ("b", 2)])


def test_commit_is_visible_when_success_markers_are_disabled(spark, tmp_path):
    stored = StoredTable(spark, str(tmp_path), SCHEMA)
    with session_settings(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        stored.commit(rows(spark, a=1))
    assert_rows(stored.read(), [("a", 1)])


@pytest.mark.parametrize("key", [["key"], []], ids=["keyed", "unkeyed"])
def test_layers_are_compacted_by_generation(spark, tmp_path, monkeypatch, key):
    monkeypatch.setattr(stored_table, "LAYERS_PER_FOLD", 3)
    stored = StoredTable(spark, str(tmp_path), SCHEMA, key)
    changes = [(name, number) for number, name in enumerate("abacabdaba")]
    layer_counts = []
    for name, number in changes:
        stored.commit(
            rows(spark, **{name: number}).coalesce(1), f"change-{number}", seen=number
        )
        layer_counts.append(len(stored.read().inputFiles()))

    assert layer_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert_rows(stored.read(), dict(changes).items() if key else changes)
    assert (stored.last_label(), stored.notes()) == ("change-9", {"seen": 9})


def test_partitions_are_read_and_compacted_independently(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "LAYERS_PER_FOLD", 3)
    stored = StoredTable(spark, str(tmp_path), SCHEMA, ["key"], part=F.length("key"))
    stored.replace(rows(spark, a=0, b=0, cc=0, ddd=0))
    untouched_files = set(stored.read([2, 3]).inputFiles())
    stored.commit(rows(spark, a=1))
    assert [len(stored.read([partition]).inputFiles()) for partition in (1, 2, 9)] == [
        2,
        1,
        0,
    ]

    stored.commit(rows(spark, a=2))
    assert len(stored.read([1]).inputFiles()) == 1
    assert set(stored.read([2, 3]).inputFiles()) == untouched_files
    assert_rows(stored.read(), [("a", 2), ("b", 0), ("cc", 0), ("ddd", 0)])
    assert_rows(stored.read_last_commit(), [("a", 2)])


def test_retention_deletes_only_commits_from_same_run(spark, tmp_path):
    StoredTable(spark, str(tmp_path), SCHEMA).replace(rows(spark, a=0), "earlier-run")
    stored = StoredTable(spark, str(tmp_path), SCHEMA, retain=1)
    for number in range(1, 4):
        stored.replace(rows(spark, a=number), str(number))

    assert [Path(folder).suffix for folder in stored.superseded()] == [
        ".earlier-run",
        ".2",
    ]
    assert_rows(stored.read(), [("a", 3)])


def test_concurrent_writer_fails_without_modifying_table(spark, tmp_path):
    stored = StoredTable(spark, str(tmp_path), SCHEMA)
    stored.commit(rows(spark, a=1))
    with sole_writer(spark, stored.path):
        before = set(tmp_path.rglob("*"))
        with pytest.raises(FolderBusyError):
            stored.commit(rows(spark, b=2))
        assert set(tmp_path.rglob("*")) == before
    stored.commit(rows(spark, c=3))
    assert_rows(stored.read(), [("a", 1), ("c", 3)])


def test_abandoned_lease_expires_and_active_lease_is_renewed(
    spark, tmp_path, monkeypatch
):
    def is_locked():
        try:
            with sole_writer(spark, str(tmp_path)):
                return False
        except FolderBusyError:
            return True

    monkeypatch.setattr(leases, "LEASE_SECONDS", 2)
    assert not is_locked()
    (tmp_path / "_leases" / "killed").touch()
    assert is_locked()
    time.sleep(2.1)
    with sole_writer(spark, str(tmp_path)):
        time.sleep(2.1)
        assert is_locked()


def test_latest_version_ignores_failed_writes(spark, tmp_path):
    with new_version(spark, str(tmp_path), "model") as first_path:
        rows(spark, a=1).write.parquet(first_path)
    with pytest.raises(FolderBusyError), new_version(
        spark, str(tmp_path), "model"
    ) as second_path:
        rows(spark, a=2).write.parquet(second_path)
        with new_version(spark, str(tmp_path), "model"):
            pytest.fail("a second writer got a folder")
    assert get_latest_version_path(spark, str(tmp_path), "model") == first_path


def test_materialized_table_uses_checkpoint_dir_and_deletes_old_files(spark):
    materialized = MaterializedTable(spark.range(4), total=F.sum("id"))
    old_file = Path(urlparse(materialized.rows.inputFiles()[0]).path)
    assert old_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert materialized.figures == {"total": 6}

    materialized.advance(materialized.rows.filter("id > 9"), rows=F.count("*"))
    assert materialized.figures == {"rows": 0}
    assert not old_file.exists()


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_session_settings_are_restored_after_error(spark):
    overrides = {"spark.sql.caseSensitive": "true", "spark.sql.shuffle.partitions": "1"}
    before = spark.conf.getAll
    with pytest.raises(KeyError), session_settings(spark, overrides):
        raise KeyError
    assert spark.conf.getAll == before
