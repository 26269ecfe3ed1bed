"""Tests that tables with rows for every business are not broadcast."""

import uuid

from highstreet.insights.categories import attribute_rating_lift
from tests.support.building import listing, review, write_tables
from tests.support.comparing import assert_rows
from tests.support.plans import get_physical_plan


def test_business_attributes_are_not_broadcast(spark, tmp_path):
    businesses = [listing("a"), listing("b", attributes={"WiFi": "False"})]
    businesses += [listing(uuid.uuid4().hex) for _ in range(50_000)]
    reviews = [review("r", "u", "a", stars=5.0), review("s", "u", "b")]
    data_dir = write_tables(tmp_path, businesses=businesses, reviews=reviews)

    lift_df = attribute_rating_lift(spark, data_dir)

    assert_rows(lift_df, [("cafés", "wifi", 1, 1, 5.0, 3.0)])
    assert "BroadcastHashJoin [business_id" not in get_physical_plan(lift_df)
