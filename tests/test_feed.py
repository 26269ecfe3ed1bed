"""Tests for loading and validating raw feed lines, using Python's JSON parser as the reference.

The corrupt lines and type mismatches are synthetic test data.
"""

import json
from collections import defaultdict

import numpy as np
import pytest

from highstreet.feed import loading, validation
from highstreet.sources.json_lines import JsonExport
from highstreet.sources.schemas import BUSINESS, DATASETS, USER
from highstreet.sources.versions import get_latest_version_path
from tests.support.awkward import TRAILING_CONTENT_LINES
from tests.support.building import make_feed_line, load_rows, table, write_tables
from tests.support.comparing import assert_rows

DATASETS_BY_NAME = {dataset.name: dataset for dataset in DATASETS}


def parse_json_object(line):
    try:
        record = json.loads(line)
    except ValueError:
        return None
    return record if isinstance(record, dict) else None


def records(data_dir, dataset):
    lines = [
        row["line"]
        for row in load_rows(data_dir, "feed_lines")
        if row["dataset"] == dataset
    ]
    return [parse_json_object(line) or {} for line in lines if line.strip()]


def matches_type(value, type_name):
    if type_name == "map":
        return isinstance(value, dict) and all(
            isinstance(v, str | None) for v in value.values()
        )
    if type_name in ("integer", "long"):
        limit = 2**31 if type_name == "integer" else 2**63
        return type(value) is int and -limit <= value < limit
    return type(value) in ((str,) if type_name == "string" else (int, float))


def cast_value(value, type_name):
    if type_name == "map" and isinstance(value, dict):
        entries = (
            k if v is None else f"{k}={cast_value(v, 'string')}"
            for k, v in value.items()
        )
        return "|".join(sorted(entries))
    if type_name == "string" and not isinstance(value, str | None):
        return json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    if not matches_type(value, type_name):
        return None
    return float(np.float32(value)) if type_name == "float" else value


def status(row):
    record = parse_json_object(row["line"])
    dataset = DATASETS_BY_NAME.get(row["dataset"])
    if not row["line"].strip():
        return "blank"
    if record is None or dataset is None:
        return "malformed"
    if not all(
        record.get(name) and matches_type(record[name], "string")
        for name in dataset.ids
    ):
        return "missing_id"
    field_types = {
        field.name: field.dataType.typeName() for field in dataset.json_schema
    }
    non_null_fields = {name for name in field_types if record.get(name) is not None}
    if not all(
        matches_type(record[name], field_types[name]) for name in non_null_fields
    ):
        return "wrong_type"
    if dataset is BUSINESS and (
        field_types.keys() - non_null_fields - {"state"}
        or None in [*record["attributes"].values(), *record["hours"].values()]
    ):
        return "missing_field"
    return "ok"


@pytest.mark.parametrize(
    "job, dataset",
    [(loading.load_business_lines, BUSINESS), (loading.load_user_lines, USER)],
)
def test_type_mismatch_does_not_affect_other_fields(spark, data_dir, job, dataset):
    expected = [
        [
            cast_value(record.get(field.name), field.dataType.typeName())
            for field in dataset.schema
        ]
        for record in records(data_dir, dataset.name)
    ]
    assert_rows(job(spark, data_dir), expected)


def test_loading_never_overwrites_an_export(spark, tmp_path):
    (tmp_path / "user.json").write_text("{}")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        loading.load_with_declared_schema(
            table(spark, "feed_lines"), USER, JsonExport(str(tmp_path))
        )
    assert (tmp_path / "user.json").read_text() == "{}"


def test_loads_lines_with_inferred_schema(spark, sample_dir):
    def get_expected_value(record, name):
        value = record.get(name)
        return float(value) if name == "stars" and value is not None else value

    expected = [
        [
            dataset,
            *(get_expected_value(record, name) for name in loading.ACTIVITY_COLUMNS),
        ]
        for dataset in ("review", "checkin", "tip")
        for record in records(sample_dir, dataset)
    ]
    assert_rows(loading.load_inferred_lines(spark, sample_dir), expected)


def test_schema_inference_is_case_sensitive_and_handles_fully_corrupt_dataset(
    spark, tmp_path
):
    lines_df = table(
        spark,
        "feed_lines",
        make_feed_line(
            1, "review", {"text": "lower", "Text": "upper", "stars": 4, "DATE": "x"}
        ),
        make_feed_line(2, "tip", "export stopped"),
        make_feed_line(3, "tip", " "),
    )
    activity_df = loading.load_activity(lines_df, JsonExport(str(tmp_path)))
    expected = [("review", "lower", 4.0, None), ("tip", None, None, None)]
    assert_rows(activity_df.select("dataset", "text", "stars", "date"), expected)
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_schema_inference_handles_mixed_types(spark, awkward_dir):
    line_count = sum(
        len(records(awkward_dir, dataset)) for dataset in ("review", "checkin", "tip")
    )
    assert len(loading.load_inferred_lines(spark, awkward_dir).collect()) == line_count


def test_infers_field_types_from_all_values(spark, data_dir):
    observed_types = defaultdict(list)
    for row in load_rows(data_dir, "feed_lines"):
        for name, value in (parse_json_object(row["line"]) or {}).items():
            observed_types[row["dataset"], name].extend(
                [] if value is None else [type(value).__name__]
            )
    spark_types = {"int": "bigint", "float": "double", "float int": "double"}
    spark_types |= {"bool": "boolean", "dict": "struct", "list": "array"}
    expected = [
        (
            dataset,
            name,
            spark_types.get(" ".join(sorted(set(types))), "string"),
            len(types),
            dataset in DATASETS_BY_NAME
            and name in DATASETS_BY_NAME[dataset].schema.names,
        )
        for (dataset, name), types in observed_types.items()
    ]
    assert_rows(validation.infer_feed_schemas(spark, data_dir), expected)


def test_every_line_is_validated_and_written_unchanged_to_its_partition(
    spark, data_dir, tmp_path
):
    lines = [row | {"status": status(row)} for row in load_rows(data_dir, "feed_lines")]
    assert len({line["status"] for line in lines}) == 6

    status_df = validation.validate_feed_lines(spark, data_dir, str(tmp_path))

    assert_rows(
        status_df,
        [(line["line_id"], line["dataset"], line["status"]) for line in lines],
    )
    for destination, expected_lines in {
        "quarantine": [line for line in lines if line["status"] != "ok"],
        "tip": [
            line
            for line in lines
            if line["status"] == "ok" and line["dataset"] == "tip"
        ],
    }.items():
        version_path = get_latest_version_path(spark, str(tmp_path), "lines")
        partition_df = spark.read.parquet(f"{version_path}/destination={destination}")
        assert_rows(partition_df, [line.values() for line in expected_lines])


def test_validates_very_long_line_without_truncation(spark):
    record = {
        "business_id": "b",
        "date": ", ".join(["2020-01-01 10:00:00"] * 1_100_000),
    }
    validated_df = validation.with_validation_status(
        table(spark, "feed_lines", make_feed_line(1, "checkin", record))
    )
    assert_rows(validated_df.select("status"), [("ok",)])


def test_validates_numeric_literals_without_coercion(spark):
    statuses = {"1": "ok", "-0": "ok", str(2**63 - 1): "ok", "null": "ok"}
    statuses |= dict.fromkeys(["1.0", "1e2", str(2**63), '"1"', "true"], "wrong_type")
    statuses |= dict.fromkeys(["01", "NaN", "1}{"], "malformed")
    lines = [
        make_feed_line(
            line_id,
            "tip",
            f'{{"user_id":"u","business_id":"b","compliment_count":{literal}}}',
        )
        for line_id, literal in enumerate(statuses)
    ]
    validated_df = validation.with_validation_status(table(spark, "feed_lines", *lines))
    assert_rows(validated_df.select("line_id", "status"), enumerate(statuses.values()))


@pytest.mark.parametrize(
    "job, dataset",
    [
        (loading.load_business_lines, "business"),
        (loading.load_user_lines, "user"),
        (loading.load_inferred_lines, "tip"),
    ],
)
def test_record_with_trailing_content_yields_one_null_row(
    spark, tmp_path, job, dataset
):
    lines = [
        make_feed_line(line_id, dataset, line)
        for line_id, line in enumerate(TRAILING_CONTENT_LINES)
    ]
    result_df = job(spark, write_tables(tmp_path, feed_lines=lines)).drop("dataset")
    assert_rows(result_df, [[None] * len(result_df.columns)] * len(lines))
