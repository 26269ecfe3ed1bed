"""Tests that warehouse task sizes stay bounded as the tables grow."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from highstreet.operators import sizing
from highstreet.plans.warehouse import activity_warehouse
from highstreet.session import session_settings, get_shuffle_partitions
from tests.support.building import listing, write_tables
from tests.support.plans import LARGE_DATA_CONFIG


def test_checkins_with_null_user_do_not_cause_partition_skew(spark, tmp_path):
    business_ids = [f"shop{i}" for i in range(100)]
    times = ", ".join(
        f"{date(2020, 1, 1) + timedelta(day)} 10:00:00" for day in range(40)
    )
    data_dir = write_tables(
        tmp_path,
        businesses=map(listing, business_ids),
        site_users=[{"user_id": "someone"}],
        checkins=[
            {"business_id": business_id, "date": times} for business_id in business_ids
        ],
    )
    with session_settings(spark, LARGE_DATA_CONFIG):
        facts_df = activity_warehouse(spark, data_dir)
        partition_sizes = dict(
            facts_df.groupBy(F.spark_partition_id()).count().collect()
        ).values()
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 2500


def test_limit_task_size_scales_partitions_and_keeps_smaller_split_size(spark):
    config_key = "spark.sql.files.maxPartitionBytes"
    with session_settings(spark, {config_key: "1MB"}):
        with sizing.limit_task_size(
            spark.range(100 * sizing.BYTES_PER_SMALL_TASK // 8)
        ):
            assert (get_shuffle_partitions(spark), spark.conf.get(config_key)) == (
                200,
                str(2**20),
            )
        assert (get_shuffle_partitions(spark), spark.conf.get(config_key)) == (8, "1MB")
