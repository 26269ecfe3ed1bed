"""Purge dormant accounts, their reviews and tips, and all references to them in friend lists.

The purge is applied while loading the export into the store, so purged rows never reach a stored
file, even if a run is interrupted. The export is never modified.
"""

from datetime import date
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from highstreet.functions.times import strict_time
from highstreet.operators.joins import skew_join, filter_not_null
from highstreet.session import run_concurrently
from highstreet.sources.leases import sole_writer
from highstreet.sources.schemas import TABLE_SCHEMAS
from highstreet.sources.scratch import make_scratch_path, temporary_table
from highstreet.sources.stored_table import StoredTable
from highstreet.sources.tables import create_empty_df, read_tables, list_table_files

DORMANT_BEFORE = date(2021, 1, 1)
PURGED_TABLES = ("site_users", "reviews", "tips")

_LOG_SCHEMA = "source_table string, removed_rows bigint, changed_rows bigint"


def find_dormant_users(
    users: DataFrame, reviews: DataFrame, tips: DataFrame, cutoff: date
) -> DataFrame:
    """Return the ids of accounts whose latest sign-up, review or tip is before ``cutoff``.

    Accounts with no known timestamp are not considered dormant.
    """
    signups = users.select("user_id", strict_time(F.col("member_since")), F.lit(True))
    content_dfs = (df.select("user_id", "date", F.lit(False)) for df in (reviews, tips))
    activity = reduce(DataFrame.union, content_dfs, signups).toDF(
        "user_id", "date", "has_account"
    )
    is_dormant = F.some("has_account") & (F.max("date").cast("date") < cutoff)
    flagged_users = (
        filter_not_null(activity, "user_id")
        .groupBy("user_id")
        .agg(is_dormant.alias("is_dormant"))
    )
    return flagged_users.filter("is_dormant").select("user_id")


def remove_erased_friends(users: DataFrame, purged_ids: DataFrame) -> DataFrame:
    """Remove ``purged_ids`` from ``friends`` and flag the modified rows with ``is_changed``.

    Only the indices to remove are joined back to each list, which is then rebuilt within its row.
    """
    friend_ids = F.array_remove(
        F.transform(F.split("friends", ","), lambda x: F.trim(x)), ""
    )
    friend_lists = users.withColumns(
        {"digest": F.unhex(F.sha2("friends", 256)), "pieces": friend_ids}
    )
    exploded_df = friend_lists.select(
        "digest", F.posexplode_outer("pieces").alias("place", "user_id")
    )
    matches_by_list = skew_join(exploded_df, purged_ids, "user_id").groupBy("digest")
    joined_df = skew_join(
        friend_lists,
        matches_by_list.agg(F.collect_set("place").alias("gone")),
        "digest",
        "left",
    )

    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("pieces") - 1), "gone"
    )
    retained_friends = F.array_join(
        F.transform(retained_indices, lambda index: F.col("pieces")[index]), ", "
    )
    updated_friends = F.coalesce(F.nullif(retained_friends, F.lit("")), F.lit("None"))
    friends = F.when(F.isnull("gone"), F.col("friends")).otherwise(updated_friends)
    return joined_df.withColumns(
        {"friends": friends, "is_changed": F.isnotnull("gone")}
    )


class PurgedStore:
    """The three purged ``tables`` under ``root``, with a ``log`` of removed and changed counts."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.tables = {
            name: StoredTable(spark, f"{root}/{name}", TABLE_SCHEMAS[name])
            for name in PURGED_TABLES
        }
        self.log = StoredTable(spark, f"{root}/purge_log", _LOG_SCHEMA)

    def purge(self, data_dir: str, cutoff: date = DORMANT_BEFORE) -> None:
        """Write the tables without users last active before ``cutoff``; a no-op once complete.

        A store is tied to one export and cutoff. Any other combination raises, because existing
        files would retain rows that should be purged, and this library never deletes the output
        of an earlier run.
        """
        files = {
            name: list_table_files(self.spark, data_dir, name) for name in PURGED_TABLES
        }
        purge_metadata = {"cutoff": cutoff.isoformat(), "export": files}
        with sole_writer(self.spark, self.root):
            if not self.log.exists():
                self.log.replace(
                    create_empty_df(self.spark, _LOG_SCHEMA), "begun", **purge_metadata
                )
            if self.log.notes() != purge_metadata:
                raise ValueError(
                    f"{self.root} holds another purge; replace it by a new folder"
                )
            if self.log.last_label() == "begun":
                self.log.commit(self._store_tables(data_dir, cutoff), "done")

    def _store_tables(self, data_dir: str, cutoff: date) -> DataFrame:
        source_dfs = read_tables(self.spark, data_dir, *PURGED_TABLES)
        with temporary_table(find_dormant_users(*source_dfs, cutoff)) as purged_ids:
            named_dfs = list(zip(PURGED_TABLES, source_dfs))
            counts = run_concurrently(
                self.spark,
                lambda named_df: self._store(*named_df, purged_ids),
                named_dfs,
            )
        return self.spark.createDataFrame(pa.Table.from_pylist(counts))

    def _store(
        self, name: str, df: DataFrame, purged_ids: DataFrame
    ) -> dict[str, str | int]:
        if "friends" in df.columns:
            df = remove_erased_friends(df, purged_ids)
        else:
            df = df.withColumn("is_changed", F.lit(False))
        flagged_df = skew_join(
            df, purged_ids.withColumn("is_erased", F.lit(True)), "user_id", "left"
        )
        observation = Observation()
        is_retained = F.isnull("is_erased")
        changed_count = F.count_if(is_retained & F.col("is_changed")).alias(
            "changed_rows"
        )
        observed_df = flagged_df.observe(
            observation, F.count("is_erased").alias("removed_rows"), changed_count
        )
        self.tables[name].replace(observed_df.filter(is_retained), "purged")
        return {"source_table": name, **observation.get}


def purge_dormant_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DORMANT_BEFORE,
) -> DataFrame:
    """Write users, reviews and tips without dormant accounts, and return the remaining rows."""
    store = PurgedStore(
        spark, f"{output_dir or make_scratch_path(spark, 'store')}/purged"
    )
    store.purge(data_dir, cutoff)
    table_dfs = (
        table.read().withColumn("source_table", F.lit(name))
        for name, table in store.tables.items()
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), table_dfs
    )
    return combined_df.select(
        "source_table", "user_id", "friends", "review_id", "business_id", "date"
    )
