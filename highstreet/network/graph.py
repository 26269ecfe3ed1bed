"""Build a graph from users' friend lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.functions.lists import split_names
from highstreet.operators.edges import add_reverse_edges
from highstreet.operators.joins import skew_join, filter_not_null
from highstreet.operators.ranking import number_rows
from highstreet.sources.tables import read_table

# Placeholder values in a friend list that are not user ids.
NO_FRIEND_MARKERS = ("", "None")


def explode_friends(users: DataFrame) -> DataFrame:
    """Explode ``friends`` into one row per ``friend_id``, dropping placeholders and self-links."""
    friend_id = F.col("friend_id")
    return (
        filter_not_null(users, "user_id", "friends")
        .withColumn("friend_id", F.explode(split_names("friends")))
        .filter(~friend_id.isin(*NO_FRIEND_MARKERS) & (friend_id != F.col("user_id")))
        .drop("friends")
    )


def _to_undirected_pairs(
    links: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Deduplicate links into (``low``, ``high``) pairs, flagging which directions are present."""
    is_ascending = F.col(src_column) < F.col(dst_column)
    return links.groupBy(
        F.least(src_column, dst_column).alias("low"),
        F.greatest(src_column, dst_column).alias("high"),
    ).agg(
        F.bool_or(is_ascending).alias("upward"),
        F.bool_or(~is_ascending).alias("downward"),
    )


def build_link_table(users: DataFrame) -> DataFrame:
    """Return distinct friend links, flagging whether the friend exists and the link is mutual.

    Both directions of a pair are grouped in one aggregation, which avoids a self-join.
    """
    directions = F.stack(F.lit(2), "low", "high", "upward", "high", "low", "downward")
    links = (
        _to_undirected_pairs(explode_friends(users), "user_id", "friend_id")
        .select(
            directions.alias("user_id", "friend_id", "is_listed"),
            (F.col("upward") & F.col("downward")).alias("is_mutual"),
        )
        .filter("is_listed")
    )
    known_users = users.select(
        F.col("user_id").alias("friend_id"), F.lit(True).alias("found")
    ).distinct()
    return skew_join(links, known_users, "friend_id", "left").select(
        "user_id", "friend_id", F.isnotnull("found").alias("is_known"), "is_mutual"
    )


class FriendGraph:
    """A graph of users with numeric node ids and directed, undirected and mutual edge views.

    Numeric ids are much cheaper to shuffle than user ids. They are assigned in user id order, so
    the smallest node id maps to the smallest user id. Links to unknown users are dropped.
    """

    def __init__(self, users: DataFrame):
        self._lists = filter_not_null(users, "user_id").select("user_id", "friends")
        numbered_users = number_rows(
            self._lists.select("user_id").distinct(), ["user_id"]
        )
        self.nodes = numbered_users.withColumnRenamed("position", "node")

    def links(self) -> DataFrame:
        """Return one directed edge from each user to every user in their friend list."""
        return self._listed().distinct()

    def friendships(self) -> DataFrame:
        """Return bidirectional edges for pairs of users where either lists the other."""
        pairs = _to_undirected_pairs(self._listed(), "src", "dst")
        return add_reverse_edges(pairs.selectExpr("low AS src", "high AS dst"))

    def confirmed_friendships(self) -> DataFrame:
        """Return bidirectional edges for pairs of users who list each other."""
        mutual_pairs = _to_undirected_pairs(self._listed(), "src", "dst").filter(
            "upward AND downward"
        )
        return add_reverse_edges(mutual_pairs.selectExpr("low AS src", "high AS dst"))

    def for_every_user(self, node_metrics: DataFrame) -> DataFrame:
        """Return one row per user with ``user_id``, ``node`` and the left-joined node metrics."""
        return self.nodes.join(node_metrics, "node", "left")

    def with_user_id(
        self, df: DataFrame, node_column: str, id_column: str
    ) -> DataFrame:
        """Add ``id_column`` with the user id for ``node_column``, which may be heavily skewed."""
        id_lookup = self.nodes.toDF(id_column, node_column)
        return skew_join(df, id_lookup, node_column, "left")

    def _listed(self) -> DataFrame:
        lists_with_src = skew_join(
            self._lists.distinct(), self.nodes.toDF("user_id", "src"), "user_id"
        )
        edges = skew_join(
            explode_friends(lists_with_src),
            self.nodes.toDF("friend_id", "dst"),
            "friend_id",
        )
        return edges.select("src", "dst")


def friend_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode friend lists into links, identifying unknown friends and one-way links."""
    return build_link_table(read_table(spark, data_dir, "site_users"))
