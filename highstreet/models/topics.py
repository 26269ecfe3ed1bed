"""Extract themes from reviews and tips, and score each business's sentiment per theme.

The method is language-agnostic and processes every word of every text.

1. Exclude opinion words, which are associated with high or low ratings. Neutral words concentrated
   in certain businesses ("menu", "brakes") are seed *subjects*, or aspect terms. Words used in the
   same contexts as the seeds are subjects too, even if common to all businesses ("staff").
2. Link each subject to a more frequent one (its *leader*) whose mentions correlate with its own
   across businesses, if there is one. Each connected component forms a theme.
3. Score each sentence with a sentiment model trained on review ratings. This covers tips, which are
   unrated, and lets one review be positive about the food and negative about the service.
"""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from highstreet.functions.text import sentences, terms, strip_negation
from highstreet.models.sentiment import SentimentModel, label_reviews
from highstreet.operators.components import connected_components
from highstreet.operators.edges import add_reverse_edges
from highstreet.operators.joins import chunked_join, skew_join, filter_not_null
from highstreet.operators.ranking import number_rows, top_k_per_group
from highstreet.sources.scratch import MaterializedTable, materialize
from highstreet.sources.tables import read_for_parsing, read_table
from highstreet.sources.versions import new_version

MIN_CORRELATION = 0.3

_MIN_MENTIONS = 3
# Minimum ratio of a seed word's frequency in the businesses where it occurs to its corpus frequency.
_MIN_CONCENTRATION = 1.3
# Pseudo-count spread over positive and negative reviews to smooth each word's polarity.
_PRIOR_MENTIONS = 20
# Correlations are rounded to six decimal places, so the pruning bounds need this margin.
_ROUNDING_TOLERANCE = 1e-6
_WORDS_PER_THEME_NAME = 3
# A leader's outgoing link must reach this fraction of its strongest incoming correlation.
# Otherwise, a word shared by two business types would merge their themes.
_MIN_SHARE_OF_OWN = 0.85
# A word or sentence is non-neutral if it changes the odds of a high rating by this factor. A theme
# gets a verdict if positive mentions outnumber negative ones by this factor, or vice versa.
_VERDICT_RATIO = 1.5


def count_words(texts: DataFrame, model: SentimentModel) -> tuple[DataFrame, DataFrame]:
    """Count each ``word`` per ``business_id`` and per ``previous`` word in a single pass.

    Both DataFrames contain total ``mentions`` and separate counts for mentions at the start of a
    sentence, in positive and negative sentences, and in reviews with high and low ``stars``.
    """
    evidence = F.col("evidence")
    threshold = math.log(_VERDICT_RATIO)
    previous_word = F.coalesce(
        strip_negation(F.get("terms", F.col("place") - 1)), F.lit("")
    )
    group_keys = ["business_id", "previous"]
    counts = materialize(
        filter_not_null(texts, "business_id", "text")
        .select("business_id", "stars", F.explode(sentences("text")).alias("sentence"))
        .withColumn("terms", terms("sentence"))
        .withColumn("evidence", model.evidence("terms"))
        # With a non-outer explode, Spark would infer a filter that tokenizes each sentence again.
        .select("*", F.posexplode_outer("terms").alias("place", "term"))
        .filter("term IS NOT NULL")
        .withColumns({"word": strip_negation("term"), "previous": previous_word})
        .groupingSets([["word", key] for key in group_keys], "word", *group_keys)
        .agg(
            F.count("*").alias("mentions"),
            F.count_if(F.col("place") == 0).alias("openings"),
            F.count_if(evidence > threshold).alias("praise_count"),
            F.count_if(evidence < -threshold).alias("blame_count"),
            F.count_if(F.col("stars").isin(4, 5)).alias("in_good"),
            F.count_if(F.col("stars").isin(1, 2)).alias("in_bad"),
        )
    )
    return filter_not_null(counts, "business_id"), filter_not_null(counts, "previous")


def find_subjects(word_counts: DataFrame, bigram_counts: DataFrame) -> DataFrame:
    """Return each subject ``word``, its seed flag (``gathers``) and frequency rank (``position``)."""
    neutral_words = materialize(_find_neutral_words(word_counts))
    flagged = skew_join(
        bigram_counts, neutral_words.select("word", "gathers"), "word", "left"
    )
    seed_mentions = F.sum(F.when(F.col("gathers"), F.col("mentions")).otherwise(0))
    contexts = flagged.groupBy("previous").agg(
        (seed_mentions / F.sum("mentions")).alias("fit")
    )
    score = F.sum(F.col("fit") * F.col("mentions")) / F.sum("mentions")
    scores = (
        skew_join(bigram_counts, contexts, "previous")
        .groupBy("word")
        .agg(score.alias("fit"))
    )
    words = MaterializedTable(
        neutral_words.join(scores, "word"), usual=F.expr("avg(if(gathers, fit, NULL))")
    )
    is_subject = F.col("gathers") | (F.col("fit") >= (words.figures["usual"] or 0) / 2)
    return number_rows(words.rows.filter(is_subject), [F.desc("mentions"), "word"])


def _find_neutral_words(word_counts: DataFrame) -> DataFrame:
    """Return sentiment-neutral words, with seed subjects flagged in ``gathers``.

    A word that appears in most of its businesses' sentences is a stop word and cannot be a seed.
    """
    sums = {name: F.sum(name) for name in ("mentions", "openings", "in_good", "in_bad")}
    aliased_sums = [expr.alias(name) for name, expr in sums.items()]
    businesses = MaterializedTable(
        word_counts.groupBy("business_id").agg(*aliased_sums), **sums
    )
    total, _, num_pos, num_neg = ((businesses.figures[name] or 0) + 1 for name in sums)
    sizes = businesses.rows.selectExpr(
        "business_id", "mentions AS words", "openings AS sentences"
    )

    prior = _PRIOR_MENTIONS / (num_pos + num_neg)
    polarity = F.log(
        (F.col("in_good") / num_pos + prior) / (F.col("in_bad") / num_neg + prior)
    )
    concentration = F.col("around") * total / F.col("mentions") ** 2
    is_seed_candidate = F.expr(
        "homes > 2 AND 2 * repeated > mentions AND 2 * mentions <= sentences"
    )
    return (
        skew_join(word_counts, sizes, "business_id")
        .groupBy("word")
        .agg(
            *aliased_sums,
            F.sum("sentences").alias("sentences"),
            F.expr("sum(if(mentions > 1, mentions, 0))").alias("repeated"),
            F.expr("sum(mentions / greatest(words - 1, 1) * (mentions - 1))").alias(
                "around"
            ),
            F.count_if(F.col("mentions") > 1).alias("homes"),
        )
        .filter(
            (F.col("mentions") >= _MIN_MENTIONS)
            & (F.abs(polarity) < math.log(_VERDICT_RATIO))
        )
        .withColumn(
            "gathers", is_seed_candidate & (concentration >= _MIN_CONCENTRATION)
        )
        .select("word", "mentions", "gathers")
    )


def discover_themes(
    word_counts: DataFrame,
    subjects: DataFrame,
    min_correlation: float = MIN_CORRELATION,
) -> DataFrame:
    """Assign each subject ``word`` to a ``theme``, named after its most frequent subjects."""
    nodes = subjects.selectExpr("word", "gathers", "position AS node")
    counts = skew_join(
        word_counts.select("business_id", "word", "mentions"), nodes, "word"
    )
    components = connected_components(
        add_reverse_edges(_link_to_leaders(counts, min_correlation))
    )
    members = materialize(
        nodes.join(components, "node", "left").selectExpr(
            "word", "node", "coalesce(component, node) AS component"
        )
    )
    theme_name = F.array_join(
        F.sort_array(F.collect_list(F.struct("node", "word")))["word"], ", "
    )
    top_words = top_k_per_group(members, ["component"], ["node"], _WORDS_PER_THEME_NAME)
    theme_names = top_words.groupBy("component").agg(theme_name.alias("theme"))
    return skew_join(members, theme_names, "component").select("word", "theme")


def _link_to_leaders(subject_counts: DataFrame, min_correlation: float) -> DataFrame:
    """Link each seed subject to the leader with the most correlated per-business mention share.

    Any more frequent seed can be the leader. Businesses are weighted by the square root of their
    mention count so that the largest does not dominate.
    """
    sizes = MaterializedTable(
        subject_counts.groupBy("business_id").agg(
            F.sum("mentions").alias("size"), F.count_if("gathers").alias("group_size")
        ),
        weight=F.sum(F.sqrt("size")),
    )
    weight = F.sqrt("size") / (sizes.figures["weight"] or 1)
    share = F.expr("mentions / size")
    seed_counts = skew_join(subject_counts.filter("gathers"), sizes.rows, "business_id")
    shares = materialize(
        seed_counts.select(
            "business_id", "group_size", "node", weight.alias("w"), share.alias("x")
        )
    )
    pairs = materialize(_find_correlated_pairs(shares, min_correlation))
    max_incoming = pairs.groupBy(F.col("leader").alias("node")).agg(
        F.max("correlation").alias("own")
    )
    threshold = F.greatest(_MIN_SHARE_OF_OWN * F.col("own"), F.lit(min_correlation))
    candidates = pairs.join(max_incoming, "node", "left").filter(
        F.col("correlation") >= threshold
    )
    edges = top_k_per_group(candidates, ["node"], [F.desc("correlation"), "leader"], 1)
    return edges.selectExpr("node AS src", "leader AS dst")


def _find_correlated_pairs(shares: DataFrame, min_correlation: float) -> DataFrame:
    """Pair each ``node`` with every co-occurring, more frequent ``leader`` meeting the threshold.

    Uses prefix filtering. A subject's *tail* is its shares at the businesses with the most subjects,
    taken while their norm stays below ``min_correlation`` times its standard deviation. By the
    Cauchy-Schwarz inequality the tail contributes less than ``min_correlation``, so every qualifying
    pair also co-occurs outside it. Tails are joined only for pairs that could still qualify.
    """
    threshold = max(min_correlation - _ROUNDING_TOLERANCE, 0.0)
    moments = materialize(_compute_moments_and_tails(shares, threshold))
    node_shares = skew_join(shares, moments.select("node", "tail_from"), "node")
    in_tail = F.expr("group_size >= tail_from").eqNullSafe(True)
    leader_shares = shares.selectExpr(
        "business_id", "group_size", "node AS leader", "x AS y"
    )
    head_sums = (
        chunked_join(
            node_shares.filter(~in_tail), leader_shares, ["business_id"], ["leader"]
        )
        .filter("leader < node")
        .groupBy("node", "leader")
        .agg(F.expr("sum(w * x * y)").alias("head"))
    )
    leader_moments = moments.selectExpr(
        "node AS leader", "mean AS their_mean", "spread AS their_spread"
    )
    upper_bound = F.expr(
        "((head - (mean - tail_mean) * their_mean) / their_spread + tail_norm) / spread"
    )
    candidates = materialize(
        skew_join(
            skew_join(head_sums, moments, "node"), leader_moments, "leader"
        ).filter(upper_bound >= threshold)
    )
    tail_shares = skew_join(
        node_shares.filter(in_tail), candidates.select("node", "leader"), "node"
    )
    tail_sums = (
        skew_join(
            tail_shares, leader_shares.drop("group_size"), ["business_id", "leader"]
        )
        .groupBy("node", "leader")
        .agg(F.expr("sum(w * x * y)").alias("tail"))
    )
    covariance = F.expr("head + coalesce(tail, 0) - mean * their_mean")
    correlation = F.round(covariance / F.expr("spread * their_spread"), 6)
    return (
        candidates.join(tail_sums, ["node", "leader"], "left")
        .select("node", "leader", correlation.alias("correlation"))
        .filter(F.col("correlation") >= min_correlation)
    )


def _compute_moments_and_tails(shares: DataFrame, threshold: float) -> DataFrame:
    """Return each subject's mean, standard deviation and smallest tail ``group_size``, if any."""
    sums_by_size = shares.groupBy("node", "group_size").agg(
        F.expr("sum(w * x)").alias("total"), F.expr("sum(w * x * x)").alias("squares")
    )
    node_window = Window.partitionBy("node")
    variance = (
        F.sum("squares").over(node_window) - F.sum("total").over(node_window) ** 2
    )
    running_sum = F.sum("squares").over(node_window.orderBy(F.desc("group_size")))
    return (
        sums_by_size.withColumns(
            {"variance": variance, "in_tail": running_sum < threshold**2 * variance}
        )
        .groupBy("node")
        .agg(
            F.sum("total").alias("mean"),
            F.expr("sqrt(greatest(max(variance), 1e-18))").alias("spread"),
            F.expr("min(if(in_tail, group_size, NULL))").alias("tail_from"),
            F.expr("sum(if(in_tail, total, 0))").alias("tail_mean"),
            F.expr("sqrt(sum(if(in_tail, squares, 0)))").alias("tail_norm"),
        )
    )


def score_theme_sentiment(word_counts: DataFrame, themes: DataFrame) -> DataFrame:
    """Return total, positive and negative mentions and a ``verdict`` per business and theme."""
    positive = F.col("praise_count")
    negative = F.col("blame_count")
    verdict = (
        F.when(positive > _VERDICT_RATIO * negative, "praised")
        .when(negative > _VERDICT_RATIO * positive, "blamed")
        .otherwise("undecided")
    )
    return (
        skew_join(word_counts, themes, "word")
        .groupBy("business_id", "theme")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("mentions", "praise_count", "blame_count")
            )
        )
        .withColumn("verdict", verdict)
    )


def review_topics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract and write review and tip themes, and return sentiment per business and theme."""
    reviews = read_for_parsing(spark, data_dir, "reviews")
    texts = reviews.unionByName(
        read_table(spark, data_dir, "tips"), allowMissingColumns=True
    )
    with new_version(spark, output_dir, "topics") as path:
        model = SentimentModel.train(label_reviews(reviews), f"{path}/sentiment")
        word_counts, bigram_counts = count_words(texts, model)
        themes = discover_themes(word_counts, find_subjects(word_counts, bigram_counts))
        themes.write.parquet(f"{path}/themes")
    return score_theme_sentiment(
        word_counts, spark.read.schema(themes.schema).parquet(f"{path}/themes")
    )
