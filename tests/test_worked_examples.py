"""Test job boundary conditions on small synthetic datasets with hand-calculated results."""

from datetime import date

import pytest

from highstreet.catalog import find_jobs
from tests.support.building import at, make_feed_line, listing, review, write_tables
from tests.support.comparing import assert_rows

JOBS = find_jobs()


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: JOBS[job_name](
        spark, write_tables(tmp_path, **tables)
    )


def rating(
    business_id: str, stars: float, user_id: str = "u", on: str | None = None, **columns
) -> dict:
    return review(
        "r", user_id, business_id, stars=float(stars), date=on and at(on), **columns
    )


def visits(business_id: str | None, *times: str) -> dict:
    return {"business_id": business_id, "date": ", ".join(times)}


def user(user_id: str, friends: str | None = None, **columns) -> dict:
    return {"user_id": user_id, "friends": friends, **columns}


def test_weighted_ratings_use_latest_rating_per_user(run):
    reviews = [
        rating("a", 1, on="2020-01-01"),
        rating("a", 5, on="2021-01-01"),
        rating("a", 4, on="2021-01-01"),
        rating("a", 2),
        rating("a", 0, on="2022-01-01"),
        rating("b", 1, "u"),
        rating("b", 3, "v"),
    ]
    expected = [("a", 1, 5.0, (5 + 10 * 3) / 11), ("b", 2, 2.0, (4 + 10 * 3) / 12)]
    assert_rows(run("weighted_business_ratings", reviews=reviews), expected)


def test_best_and_worst_outlets_require_five_ratings(run):
    names = {"a": "Deli", "b": " deli ", "c": "DELI", "d": "Deli", "alone": "Inn"}
    reviews = (
        [rating("a", 4)] * 5
        + [rating("b", 2)] * 5
        + [rating("c", 5)] * 4
        + [rating("c", 0)]
    )
    businesses = [listing(key, name=name) for key, name in names.items()]
    chains_df = run("chain_ratings", businesses=businesses, reviews=reviews)
    assert_rows(chains_df, [("deli", 4, 14, 50 / 14, "a", 4.0, "b", 2.0)])


def test_feed_line_is_late_at_48_hours_or_more(run):
    times = ["2024-01-03 10:00:00", "2024-01-03 10:00:01", "2024-01-05 10:00:00"]
    times += ["2024-01-05 10:00:01", "2024-01-05"]
    lines = [
        make_feed_line(index, "tip", {"date": time}, day=5)
        for index, time in enumerate(times)
    ]
    expected = ("tip", at("2024-01-05 10:00"), 4, 1, 1, 23.5, 48)
    assert_rows(run("delivery_lateness", feed_lines=lines), [expected])


def test_boundary_values_do_not_violate_rules(run):
    violations_df = run(
        "rule_violations",
        businesses=[
            listing("a", stars=5.0, is_open=0, latitude=90.0, longitude=0.0),
            listing("b", stars=0.5, is_open=2, latitude=0.0, longitude=0.0),
        ],
        site_users=[
            user("u", fans=2**31 - 2, cool=0, member_since="2020-02-29 00:00:00"),
            user("v", fans=2**31 - 1, cool=-1, member_since="2021-02-29 00:00:00"),
        ],
        reviews=[rating("a", 1, text=" "), rating("a", 0, text="", funny=-1)],
        checkins=[
            visits("a", "2020-01-01 00:00:00"),
            visits("a", "2020-01-01 00:00:00", ""),
        ],
        tips=[{}, {"text": ""}],
    )
    assert_rows(violations_df.select("total_rows", "violating_rows"), [(2, 1)] * 11)


def test_market_rollup_keeps_null_city_and_interpolates_median(run):
    businesses = [listing("a", state="S", city=" Ash"), listing("b", state="S")]
    businesses += [listing("a", state="T"), listing("idle", state="S", city="ASH")]
    reviews = [rating("a", 1), rating("a", 4, "v"), rating("b", 5), rating("b", 6, "w")]
    assert_rows(
        run(
            "market_rollup",
            businesses=businesses,
            reviews=[*reviews, rating("unlisted", 1)],
        ),
        [
            ("city", "S", "ash", 2, 2, 2, 2.5, 2.5),
            ("city", "S", None, 1, 1, 1, 5.0, 5.0),
            ("state", "S", None, 3, 3, 2, 10 / 3, 4.0),
            ("all", None, None, 3, 3, 2, 10 / 3, 4.0),
        ],
    )


def test_attribute_lift_weights_businesses_equally(run):
    attrs = {"WiFi": "u'False'", "Bar": "None"}
    businesses = [
        listing("a"),
        listing("b"),
        listing("c", attributes=attrs),
        listing("unrated"),
    ]
    reviews = [*[rating("a", 5)] * 3, rating("b", 2), rating("c", 1)]
    assert_rows(
        run("attribute_rating_lift", businesses=businesses, reviews=reviews),
        [("cafés", "wifi", 2, 1, 3.5, 1.0), ("cafés", "bar", 1, 2, 1.0, 3.5)],
    )


def test_category_lift_excludes_uncategorized_businesses(run):
    rows = [("a", "X"), ("a", "y, x"), ("b", "X"), ("c", "Z"), ("d", "")]
    pairs_df = run(
        "category_pairs",
        businesses=[listing(key, categories=names) for key, names in rows],
    )
    assert_rows(pairs_df, [("x", "y", 1, 2, 1, 1 * 3 / (2 * 1))])


def test_city_ranking_keeps_top_twenty_and_sorts_nulls_last(run):
    ids = [f"b{index:02}" for index in range(21)]
    businesses = [
        *map(listing, ids),
        listing("x", city="Elm"),
        listing("y", city="elm "),
    ]
    reviews = [
        *(rating(key, 3) for key in ids),
        rating("x", 5, cool=None),
        rating("y", 1, cool=-9),
    ]
    expected = [(None, None, rank, key, 4.0) for rank, key in enumerate(ids[:20], 1)]
    expected += [(None, "elm", 1, "y", -7.0), (None, "elm", 2, "x", None)]
    assert_rows(
        run("top_businesses_per_city", businesses=businesses, reviews=reviews), expected
    )


def test_checkin_share_is_relative_to_category_total(run):
    ids = [f"b{index:02}" for index in range(21)]
    ranking_df = run(
        "top_checkins_per_category",
        businesses=[*map(listing, ids), listing("closed", is_open=0)],
        checkins=[
            *(visits(key, "x") for key in [*ids, "closed"]),
            visits("b20", "", "", "", ""),
        ],
    )
    tied_rows = [
        ("cafés", rank, key, 1, 1 / 25) for rank, key in enumerate(ids[:19], 2)
    ]
    assert_rows(ranking_df, [("cafés", 1, "b20", 5, 5 / 25), *tied_rows])


def test_overnight_sunday_hours_extend_into_monday(run):
    in_hours = ["2023-01-01 22:00:00", "2023-01-02 00:00:00", "2023-01-02 01:59:59"]
    out_of_hours = ["2023-01-01 21:59:59", "2023-01-02 02:00:00"]
    hours = {"late": {"Sunday": "22:0-2:0"}, "all day": {"Monday": "0:0-0:0"}}
    counts_df = run(
        "checkins_outside_hours",
        businesses=[listing(key, hours=ranges) for key, ranges in hours.items()],
        checkins=[visits(key, *in_hours, *out_of_hours) for key in hours],
    )
    assert_rows(counts_df, [("late", 5, 2, 0.4), ("all day", 5, 2, 0.4)])


def test_peak_hour_ties_resolve_to_earliest_in_week(run):
    times = ["2023-01-01 00:00:00", "2023-01-02 23:59:59"] * 2 + ["2023-01-02 08:00:00"]
    assert_rows(
        run("checkin_peak_hours", checkins=[visits("a", *times)]),
        [
            ("a", 7, 0, 2, 0.4, False),
            ("a", 1, 23, 2, 0.4, True),
            ("a", 1, 8, 1, 0.2, False),
        ],
    )


def test_trailing_mean_spans_three_calendar_months(run):
    ratings = [
        ("2022-11-30", 1),
        ("2022-11-01", 1),
        ("2023-01-31", 4),
        ("2023-02-01", 5),
    ]
    assert_rows(
        run(
            "monthly_rating_trend",
            reviews=[rating("a", stars, on=day) for day, stars in ratings],
        ),
        [
            ("a", date(2022, 11, 1), 2, 1.0, 1.0, 1.0),
            ("a", date(2023, 1, 1), 1, 4.0, 2.0, 2.0),
            ("a", date(2023, 2, 1), 1, 5.0, 4.5, 2.75),
        ],
    )


def test_elite_status_applies_only_in_award_year(run):
    reviews = [
        rating("a", 5, on="2020-12-31 23:59:59"),
        rating("a", 1, on="2021-01-01", useful=3),
    ]
    reviews += [
        rating("a", 4, "v", "2021-06-01", useful=None),
        rating("a", 4, "w", "2021-06-01"),
    ]
    users = [user("u", elite="20,20, 2021"), user("v")]
    assert_rows(
        run("elite_rating_gap", site_users=users, reviews=reviews),
        [(2020, True, 1, 1, 5.0, 0.0), (2021, False, 2, 2, 2.5, 3.0)],
    )


def test_friend_led_review_requires_strictly_earlier_friend_review(run):
    times = [
        ("first", "10:00"),
        ("tied", "10:00"),
        ("tied", "12:00"),
        ("led", "10:00:01"),
    ]
    users = [user("tied", "first"), user("led", "first, tied"), user("first", "led")]
    reviews = [rating("a", 3, key, f"2023-01-01 {time}") for key, time in times]
    assert_rows(
        run("friend_led_reviews", site_users=users, reviews=reviews),
        [("a", 3, 1, 1 / 3)],
    )


def test_friend_links_are_classified_as_mutual_one_way_or_unknown(run):
    users = [
        user("a", "b, b, a, c"),
        user("a", "None, , B"),
        user("b", "a"),
        user("c", "a,b"),
    ]
    known_links = [
        ("a", "b", True, True),
        ("b", "a", True, True),
        ("a", "c", True, False),
    ]
    unknown_links = [("a", "B", False, False), ("c", "a,b", False, False)]
    assert_rows(run("friend_links", site_users=users), known_links + unknown_links)


def test_triangle_count_includes_one_way_links(run):
    users = [
        user("a", "b, d, x"),
        user("b", "c"),
        user("c", "a, b"),
        user("d"),
        user("e"),
    ]
    expected = [
        ("a", 3, 1, 1 / 3),
        ("b", 2, 1, 1.0),
        ("c", 2, 1, 1.0),
        ("d", 1, 0, 0.0),
    ]
    assert_rows(
        run("friend_triangles", site_users=users), [*expected, ("e", 0, 0, 0.0)]
    )


def test_orphan_references_are_counted_by_row_and_distinct_id(run):
    checkins = [visits(key) for key in ("a", "A", "A", "a ", None)]
    counts_df = run(
        "orphan_references", businesses=[listing("a")] * 2, checkins=checkins
    )
    assert_rows(
        counts_df.filter("total_rows > 0"), [("checkins", "business_id", 5, 1, 3, 2, 1)]
    )


def test_eligibility_reports_first_failed_rule(run):
    businesses = [
        listing("no_categories", categories=None, attributes={}),
        listing("no_attributes", attributes={"WiFi": "'False'"}, hours={}),
        listing("no_hours", hours={}, is_open=0),
        listing("not_open", is_open=0, hours={"Monday": "closed"}),
        listing("short_hours", hours={"Monday": "0:0-20:0", "Friday": "20:0-0:1"}),
        listing("no_checkins"),
        listing("eligible"),
    ]
    checkins = [visits("eligible"), {"business_id": "no_checkins"}]
    eligibility_df = run("report_eligibility", businesses=businesses, checkins=checkins)
    assert_rows(eligibility_df, [(row["business_id"],) * 2 for row in businesses])


def test_drift_compares_max_reported_count_with_distinct_reviews(run):
    drift_df = run(
        "review_counter_drift",
        businesses=[
            listing("a", review_count=7),
            listing("a", review_count=3, stars=4.5),
        ],
        site_users=[user("u"), user("idle", review_count=0)],
        reviews=[
            rating("a", 5),
            rating("a", 2),
            review("other", "stranger", "a", stars=0.0),
        ],
    )
    user_rows = [
        ("user", "u", None, 1, None, None, 3.5),
        ("user", "idle", 0, 0, 0, None, None),
    ]
    assert_rows(drift_df, [("business", "a", 7, 2, 5, 4.5, 3.5), *user_rows])


def test_reverting_to_previous_status_creates_new_version(run):
    updates = [
        (2, 1, 4),
        (3, 0, 4),
        (3, 1, 4.0),
        (4, None, 4),
        (5, "yes", 4),
        (6, 1, 4),
    ]
    lines = [
        make_feed_line(
            index,
            "business",
            {"business_id": "a", "is_open": is_open, "stars": stars},
            day,
        )
        for index, (day, is_open, stars) in enumerate(updates)
    ]
    jan_2, jan_4, jan_6 = (at(f"2024-01-0{day} 10:00") for day in (2, 4, 6))
    expired_versions = [
        ("a", 1, 1, 4.0, jan_2, jan_4),
        ("a", 2, None, 4.0, jan_4, jan_6),
    ]
    history_df = run("business_status_history", feed_lines=lines)
    assert_rows(history_df, [*expired_versions, ("a", 3, 1, 4.0, jan_6, None)])


def test_review_update_adds_to_score_but_not_review_count(run):
    lines = [
        make_feed_line(1, "review", review("r", "u", "a", stars=2, cool=1), day=4),
        make_feed_line(2, "review", review(7, "u", "a", stars=1, useful=0.5), day=3),
    ]
    reviews = [rating("a", 5, cool=None), rating("b", 5, cool=None)]
    scores_df = run("incremental_review_scores", reviews=reviews, feed_lines=lines)
    assert_rows(
        scores_df, [("a", 1, 9.0, at("2024-01-04 10:00")), ("b", 1, None, None)]
    )


def test_seven_day_window_end_is_exclusive(run):
    reviews = [
        rating("a", 2, on="2023-01-07 23:59:59"),
        rating("a", 3, on="2023-01-08"),
    ]
    windows_df = run(
        "stream_city_review_windows", businesses=[listing("a")], reviews=reviews
    )
    expected = {
        1: (1, 1, 2.0),
        **dict.fromkeys(range(2, 8), (2, 1, 2.5)),
        8: (1, 0, 3.0),
    }
    assert_rows(
        windows_df,
        [(None, None, date(2023, 1, day), *stats) for day, stats in expected.items()],
    )


def test_review_deduplication_removes_only_exact_duplicates(run):
    versions = [
        rating("a", 3, text=text) for text in (None, "", "Good", "good", "good ")
    ]
    unique_df = run(
        "stream_unique_reviews", reviews=[*versions, review(None, "u", "a"), *versions]
    )
    assert_rows(unique_df.select("text"), [(row["text"],) for row in versions])


def test_tip_matches_reviews_within_next_168_hours_inclusive(run):
    tip_time = at("2021-03-10 12:00")
    inside = ["2021-03-10 12:00", "2021-03-17 12:00"]
    outside = ["2021-03-10 11:59:59.999999", "2021-03-17 12:00:00.000001"]
    matches_df = run(
        "stream_tip_review_matches",
        tips=[{"user_id": "u", "business_id": "a", "date": tip_time}] * 2,
        reviews=[
            *(rating("a", 3, on=time) for time in inside + outside),
            rating("b", 3, on=inside[0]),
        ],
    )
    assert_rows(matches_df, [("u", "a", tip_time, "r", at(time)) for time in inside])
