"""Tests for column expressions, with ANSI mode on and off."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from highstreet.functions import hours, json_values, lists, literals, text, times
from highstreet.functions.numbers import sum_counters
from highstreet.session import session_settings
from tests.support.building import at

few_examples = settings(
    max_examples=8, deadline=None, suppress_health_check=list(HealthCheck)
)


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, request):
    """Yield a helper that asserts a column function maps each key of ``cases`` to its value."""

    def check_cases(column_fn, cases):
        df = spark.range(1).select(F.explode(F.lit(list(cases))).alias("value"))
        assert dict(df.select("value", column_fn(F.col("value"))).collect()) == cases

    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield check_cases


def range_hours(duration_fn):
    return (
        lambda value: duration_fn(
            *map(hours.clock_minutes, hours.split_time_range(value))
        )
        / 60
    )


def test_minutes_apart_uses_absolute_difference_for_overnight_range(check):
    cases = {
        "8:0-22:0": 14,
        "17:0-2:0": 15,
        "0:0-0:0": 0,
        "9:30-17:0": 7.5,
        "1:0-3:0-9:0": 2,
    }
    malformed = dict.fromkeys(
        ["9:0", "closed", "10:0-24:0", "9:0 - 17:0", "-", "", None]
    )
    check(range_hours(hours.minutes_apart), cases | malformed)


def test_minutes_forward_wraps_past_midnight(check):
    check(
        range_hours(hours.minutes_forward), {"17:0-2:0": 9, "0:0-0:0": 0, "9:0-17:0": 8}
    )


def test_clock_time_parsing_is_strict(check):
    malformed = dict.fromkeys(
        ["24:0", "8:60", "008:0", " 8:0", "8:0\n", "8:0:0", "+8:0", "bad"]
    )
    cases = {"8:0": "08:00", "08:05": "08:05", "23:59": "23:59"} | malformed
    check(lambda value: hours.format_clock(hours.clock_minutes(value)), cases)


def test_unquote_strips_each_kind_of_quote_once(check):
    cases = dict.fromkeys(["u'free'", "'free'", "u''free''", "free"], "free")
    check(
        literals.unquote,
        cases | {"''a''": "'a'", "'u'a''": "u'a'", "'": "'", None: None},
    )


def test_only_null_and_false_mean_absent(check):
    absent = dict.fromkeys(["False", "'False'", "u'False'", "u''False''", None], False)
    present = dict.fromkeys(
        ["false", " False", "None", "", "''False''", "'u'False''"], True
    )
    check(literals.is_present, absent | present)


def true_keys(value):
    parsed = literals.parse_true_keys(value)
    return F.when(literals.needs_parsing(value), parsed).otherwise(
        literals.extract_simple_true_keys(value)
    )


def test_true_keys(check):
    cases = {
        "{'romantic': False, 'casual': True, 'Classy': True}": "casual,Classy",
        "{u'garage': True, 'street': False, u'lot': True}": "garage,lot",
        "{}": "",
        "{'a': 'True'}": "",
        "{'a': None, 'b': 1, 'c': 10}": "b",
        "{\"it's\": True, 'z':True}": "it's,z",
        "{'it\\'s': True}": "it's",
        "{'a': {'b': True}, 'c': True}": "c",
        "{'a': False, 'b': True, 'a': True}": "a,b",
        "{'a': True, u'a': False}": "",
    }
    # The exit() call is synthetic test data: it would have a side effect if it were executed.
    invalid = [
        "True",
        "",
        None,
        "{'a': Tru}",
        "{'a': True",
        "{1: True}",
        "{'a'}",
        "{'a': exit()}",
    ]
    check(true_keys, cases | dict.fromkeys(invalid))


def test_true_keys_handles_long_and_deeply_nested_literals(check):
    keys = [f"k{i}" for i in range(3000)]
    cases = {
        repr(dict.fromkeys(keys, True)): ",".join(keys),
        "{" * 3000 + "}" * 3000: None,
    }
    check(true_keys, cases)


_MAP_ENTRY_STRATEGY = st.builds(
    "{}'{}': {}".format,
    st.sampled_from(["", "u"]),
    st.sampled_from(["a", "b", "ab", "True", "a-b", "é", ""]),
    st.sampled_from(["True", "True", "False", "None", "1"]),
)


@few_examples
@given(st.lists(st.lists(_MAP_ENTRY_STRATEGY, max_size=4), min_size=50, max_size=50))
def test_jvm_fast_path_matches_full_parser(spark, entry_lists):
    texts = ["{" + ", ".join(entries) + "}" for entries in entry_lists]
    df = spark.range(1).select(F.explode(F.lit(texts)).alias("value"))
    value = F.col("value")
    rows = df.select(true_keys(value), literals.parse_true_keys(value)).collect()
    assert [actual for actual, _ in rows] == [expected for _, expected in rows]


def test_name_count_counts_delimited_elements(check):
    check(
        lists.name_count,
        {"": 1, "None": 1, "a, b": 2, "a,b": 1, "é, , ": 3, None: None},
    )


def test_award_year_repair_is_applied_unconditionally(check):
    cases = {
        "2019,20,20,2021": ["2019", "2020", "2021"],
        "2018,2020,2021": ["2018", "20202021"],
    }
    check(lists.award_list, cases)
    check(
        lists.award_year, {"2020": 2020, "20202021": None, " 2020": None, "٢٠٢٠": None}
    )


def test_time_list_strips_whitespace_only_after_commas(check):
    check(
        lists.time_list, {" a,  b ,\tc,": [" a", "b ", "c", ""], "": [""], None: None}
    )


def test_strict_time_ignores_session_time_zone(check):
    new_york_dst_gap = "2021-03-14 02:30:00"
    malformed = [
        "2019-02-30 10:00:00",
        "2023-3-7 9:05:00",
        "2021-01-01",
        "2021-01-01 24:00:00",
    ]
    malformed += [" 2021-01-01 00:00:00", "2021-01-01 23:59:60", "0000-01-01 00:00:00"]
    cases = {new_york_dst_gap: at(new_york_dst_gap)} | dict.fromkeys(malformed)
    check(times.strict_time, cases)


_LIST_FRAGMENT_STRATEGY = st.sampled_from(
    [",", ", ", " ", "\n", "x", "2021-01-01 10:00:00", "2021-02-30 10:00:00"]
)


@few_examples
@given(
    st.lists(
        st.lists(_LIST_FRAGMENT_STRATEGY, max_size=7).map("".join),
        min_size=50,
        max_size=50,
    )
)
def test_extract_timestamps_matches_per_element_parsing(spark, texts):
    df = spark.range(1).select(F.explode(F.lit(texts)).alias("value"))
    parsed_elements = F.transform(lists.time_list("value"), times.strict_time)
    rows = df.select(
        *map(F.array_compact, [times.extract_timestamps("value"), parsed_elements])
    ).collect()
    assert [actual for actual, _ in rows] == [expected for _, expected in rows]


def test_sum_counters_avoids_int32_overflow(spark):
    df = spark.sql(
        f"SELECT * FROM VALUES ({2**31 - 1}, 1), (1, NULL) AS counters(a, b)"
    )
    assert [total for total, in df.select(sum_counters("ab")).collect()] == [
        2**31,
        None,
    ]


def test_parse_json_object_requires_exactly_one_valid_object(spark):
    # The corrupt lines are synthetic test data.
    lines = [
        '{"a":1}',
        ' {"a":1}\t',
        "{}",
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
    ]
    lines += [
        '{"a":1}]',
        '{"a":1},0] x',
        '[{"a":1}]',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":',
        "7",
        "",
    ]
    lines_df = spark.range(1).select(F.explode(F.lit(lines)).alias("line"))
    parsed_df = lines_df.withColumn(
        "fields", json_values.parse_json_object(F.col("line"))
    )
    valid_rows = parsed_df.filter("fields IS NOT NULL").select("line").collect()
    assert [row["line"] for row in valid_rows] == lines[:3]


def test_tokenizes_negation_and_next_word_as_one_term(check):
    cases = {
        "Not bad; it ISN'T cheap, knot tied": [
            "not bad",
            "it",
            "isn't cheap",
            "knot",
            "tied",
        ]
    }
    check(text.terms, cases | {"": [], None: []})
