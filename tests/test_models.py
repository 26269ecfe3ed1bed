"""Tests for the models: holdout accuracy, data leakage, and scoring with saved models."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from highstreet.models import (
    closures,
    forecast,
    recommendations,
    segments,
    sentiment,
    star_ratings,
    suggested_categories,
    topics,
    usefulness,
)
from highstreet.sources.tables import read_table, read_tables, get_table_path
from highstreet.sources.versions import get_latest_version_path
from tests.support.building import at, load_rows, review, table, write_tables
from tests.support.comparing import assert_rows

HOLDOUT_START = at("2023-01-01")
HOLDOUT_FILTER = "date >= TIMESTAMP_NTZ '2023-01-01'"


def compute_auc(scored_pdf: pd.DataFrame, score_col: str) -> float:
    scored_pdf = scored_pdf.dropna(subset="label")
    is_positive = scored_pdf["label"] == 1
    mean_rank = scored_pdf[score_col].rank()[is_positive].mean()
    return (mean_rank - (is_positive.sum() + 1) / 2) / (~is_positive).sum()


def compute_rmse(errors: pd.Series) -> float:
    return np.sqrt((errors**2).mean())


def test_sentiment_meets_holdout_auc_threshold_and_handles_negation(
    spark, sample_dir, tmp_path
):
    scored_pdf = sentiment.review_sentiment_model(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    assert compute_auc(scored_pdf, "positive_probability") >= 0.85

    model = sentiment.SentimentModel.load(
        get_latest_version_path(spark, str(tmp_path), "sentiment")
    )
    tips = [
        {"text": f"The service was {opinion}."} for opinion in ("superb", "not superb")
    ]
    positive_row, negated_row = model.score(table(spark, "tips", *tips)).collect()
    assert positive_row["positive_probability"] > negated_row["positive_probability"]


def test_sentiment_scores_every_text_without_holdout_leakage(
    spark, awkward_dir, tmp_path
):
    reviews_df, tips_df = read_tables(spark, awkward_dir, "reviews", "tips")
    flipped_df = reviews_df.withColumn(
        "stars", F.expr(f"if({HOLDOUT_FILTER}, 6 - stars, stars)")
    )
    scored_rows = (
        sentiment.score_sentiment(reviews_df, tips_df, str(tmp_path / "a"))
        .drop("label")
        .collect()
    )

    holdout_df = reviews_df.dropna(subset=["review_id", "text"]).where(
        f"{HOLDOUT_FILTER} AND stars IN (1,2,4,5)"
    )
    expected = {
        "reviews": holdout_df.count(),
        "tips": tips_df.dropna(subset="text").count(),
    }
    assert Counter(row["source_table"] for row in scored_rows) == expected
    assert all(0 <= row["positive_probability"] <= 1 for row in scored_rows)
    assert_rows(
        sentiment.score_sentiment(flipped_df, tips_df, str(tmp_path / "b")).drop(
            "label"
        ),
        scored_rows,
    )


def test_usefulness_meets_holdout_auc_threshold(spark, sample_dir, tmp_path):
    scored_pdf = usefulness.useful_review_model(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    assert compute_auc(scored_pdf, "useful_probability") >= 0.62

    model = usefulness.UsefulnessModel.load(
        get_latest_version_path(spark, str(tmp_path), "usefulness")
    )
    assert (
        0 < model.score(table(spark, "reviews", {})).first()["useful_probability"] < 1
    )


def test_usefulness_does_not_leak_holdout_votes(spark, awkward_dir, tmp_path):
    reviews_df = read_table(spark, awkward_dir, "reviews")
    perturbed_df = reviews_df.withColumn(
        "useful", F.expr(f"if({HOLDOUT_FILTER} AND useful = 0, 9, useful)")
    )
    scored_rows = (
        usefulness.score_usefulness(reviews_df, str(tmp_path / "a"))
        .drop("label")
        .collect()
    )

    holdout_df = reviews_df.where(
        f"{HOLDOUT_FILTER} AND useful >= 0 AND review_id IS NOT NULL"
    )
    assert len(scored_rows) == holdout_df.count()
    assert all(0 <= row["useful_probability"] <= 1 for row in scored_rows)
    assert_rows(
        usefulness.score_usefulness(perturbed_df, str(tmp_path / "b")).drop("label"),
        scored_rows,
    )


def test_rating_model_beats_global_mean_baseline(spark, sample_dir):
    scored_pdf = star_ratings.rating_prediction_model(spark, sample_dir).toPandas()
    reviews_pdf = pd.read_parquet(get_table_path(sample_dir, "reviews"))
    train_mean = reviews_pdf["stars"][
        (reviews_pdf["date"] < HOLDOUT_START) & reviews_pdf["stars"].between(1, 5)
    ].mean()
    actual = scored_pdf["actual_stars"]
    assert compute_rmse(actual - scored_pdf["predicted_stars"]) <= 0.95 * compute_rmse(
        actual - train_mean
    )


def test_rating_model_handles_cold_start(spark, tmp_path):
    train_rows = [review("r", "u", "b", stars=4.0, date=at("2022-12-31 23:59:59"))]
    holdout_rows = [
        review("r", "u", "b", stars=stars, date=HOLDOUT_START)
        for stars in (0.0, 1.0, 2.0)
    ]
    holdout_rows += [
        review("r", *ids, date=HOLDOUT_START)
        for ids in (("new", "b"), ("u", "new"), (None, "b"))
    ]
    reviews_df = table(
        spark, "reviews", *train_rows, *holdout_rows, review("undated", "u", "b")
    )

    scored_df = star_ratings.predict_holdout_ratings(reviews_df, str(tmp_path))

    cold_start_rows = [("new", "b", 3.0, True, 4.0), ("u", "new", 3.0, True, 4.0)]
    assert_rows(scored_df, [("u", "b", 1.5, False, 4.0), *cold_start_rows])
    pairs_df = scored_df.select("user_id", "business_id", "actual_stars")
    assert_rows(
        star_ratings.RatingModel(spark, str(tmp_path)).predict(pairs_df),
        scored_df.collect(),
    )


def test_rating_model_converges_to_ridge_solution(spark, tmp_path):
    stars = {
        ("u", "a"): 5.0,
        ("u", "b"): 4.0,
        ("v", "b"): 1.0,
        ("v", "c"): 2.0,
        ("w", "c"): 5.0,
    }
    ratings = [review("r", *pair, stars=value) for pair, value in stars.items()] * 4
    design = np.array([[id_ in pair for id_ in "uvwabc"] for pair in stars] * 4, float)
    centred = np.array([row["stars"] for row in ratings]) - 3.4
    biases = np.linalg.solve(
        design.T @ design + np.diag([5] * 3 + [3] * 3), design.T @ centred
    )

    model = star_ratings.RatingModel(spark, str(tmp_path))
    model.train(table(spark, "reviews", *ratings), tolerance=1e-4)
    rows = model.predict(table(spark, "reviews", *ratings)).collect()
    predicted = {
        (row["user_id"], row["business_id"]): row["predicted_stars"] for row in rows
    }
    assert predicted == pytest.approx(dict(zip(stars, 3.4 + design @ biases)), abs=2e-4)


def load_visits_and_candidates(data_dir):
    """Return training visits by user, holdout pairs, and open businesses sorted by popularity."""
    train_visits = defaultdict(set)
    holdout_pairs = set()
    for row in load_rows(data_dir, "reviews"):
        if None in (row["user_id"], row["business_id"], row["date"]):
            continue
        if row["date"] < HOLDOUT_START:
            train_visits[row["user_id"]].add(row["business_id"])
        else:
            holdout_pairs.add((row["user_id"], row["business_id"]))
    user_counts = Counter(
        business_id for visited in train_visits.values() for business_id in visited
    )
    open_ids = {
        row["business_id"]
        for row in load_rows(data_dir, "businesses")
        if row["is_open"] == 1
    }
    return (
        train_visits,
        holdout_pairs,
        sorted(user_counts.keys() & open_ids, key=lambda id_: (-user_counts[id_], id_)),
    )


def test_recommends_top_ten_unseen_open_businesses_per_user(spark, data_dir):
    train_visits, _, candidates = load_visits_and_candidates(data_dir)
    recs_by_user = defaultdict(list)
    for row in sorted(recommendations.recommend_businesses(spark, data_dir).collect()):
        recs_by_user[row["user_id"]].append(row)

    assert recs_by_user.keys() <= train_visits.keys()
    for user_id, visited in train_visits.items():
        unseen, rows = set(candidates) - visited, recs_by_user[user_id]
        assert len({row["business_id"] for row in rows} & unseen) == min(
            10, len(unseen)
        )
        assert [row["position"] for row in rows] == list(
            range(1, min(10, len(unseen)) + 1)
        )
        assert rows == sorted(rows, key=lambda row: -row["score"])


def test_recommendations_beat_popularity_baseline(spark, large_sample_dir):
    train_visits, holdout_pairs, candidates = load_visits_and_candidates(
        large_sample_dir
    )
    baseline_pairs = {
        (user_id, business_id)
        for user_id, visited in train_visits.items()
        for business_id in [
            id_ for id_ in candidates[: 10 + len(visited)] if id_ not in visited
        ][:10]
    }
    recs_df = recommendations.recommend_businesses(spark, large_sample_dir)
    recommended_pairs = set(
        map(tuple, recs_df.select("user_id", "business_id").collect())
    )
    assert len(recommended_pairs & holdout_pairs) >= 1.5 * len(
        baseline_pairs & holdout_pairs
    )


def test_closure_model_detects_closed_businesses(spark, sample_dir, tmp_path):
    scored_df = closures.closed_business_model(spark, sample_dir, str(tmp_path))
    assert compute_auc(scored_df.toPandas(), "closed_probability") >= 0.75

    tables = read_tables(spark, sample_dir, "businesses", "reviews", "checkins", "tips")
    model = closures.ClosureModel.load(
        get_latest_version_path(spark, str(tmp_path), "closures")
    )
    rescored_df = model.score(closures.build_business_profiles(*tables))
    assert_rows(rescored_df.select(scored_df.columns), scored_df.collect())


def test_closure_score_does_not_leak_own_label(spark, awkward_dir, tmp_path):
    businesses_df = read_table(spark, awkward_dir, "businesses")
    activity_dfs = read_tables(spark, awkward_dir, "reviews", "checkins", "tips")
    scores = []
    for flag in (0, 1):
        is_open = F.expr(f"if(business_id = 'b0', {flag}, is_open)")
        perturbed_df = businesses_df.withColumn("is_open", is_open)
        profiles_df = closures.build_business_profiles(perturbed_df, *activity_dfs)
        scored_df = closures.ClosureModel.train(
            profiles_df, str(tmp_path / str(flag))
        ).score(profiles_df)
        scores.append(
            dict(scored_df.select("business_id", "closed_probability").collect())
        )

    assert scores[0]["b0"] == pytest.approx(scores[1]["b0"], rel=1e-9)
    assert scores[0] != pytest.approx(scores[1], rel=1e-9)
    assert all(0 <= probability <= 1 for probability in scores[0].values())


def test_forecast_beats_naive_last_month_baseline(spark, sample_dir):
    checkins_df = read_table(spark, sample_dir, "checkins")
    june_pdf = forecast.forecast_checkins(
        checkins_df, at("2023-06-01").date(), horizon=1
    ).toPandas()
    forecast_pdf = forecast.checkin_forecast(spark, sample_dir).toPandas()

    baseline = (
        forecast_pdf["business_id"]
        .map(june_pdf.set_index("business_id")["actual_count"])
        .fillna(0)
    )
    actual = forecast_pdf["actual_count"]
    assert compute_rmse(actual - forecast_pdf["forecast_count"]) <= 0.9 * compute_rmse(
        actual - baseline
    )


def test_forecast_of_constant_series_ignores_holdout_checkins(spark):
    train_times = [
        f"2023-0{month}-0{day} 12:00:00" for month in range(1, 7) for day in (1, 2)
    ]
    checkins_df = table(
        spark,
        "checkins",
        {
            "business_id": "a",
            "date": ", ".join([*train_times, "unknown", *["2023-07-01 00:00:00"] * 9]),
        },
        {"business_id": "opened later", "date": "2023-08-01 12:00:00"},
        {"date": train_times[0]},
    )
    months = [at(f"2023-{month:02}-01").date() for month in range(7, 13)]
    expected = [("a", month, 9 if month.month == 7 else 0, 2.0) for month in months]
    assert_rows(forecast.forecast_checkins(checkins_df), expected)


def test_forecast_learns_seasonality_from_full_history(spark):
    months = [
        f"{year}-{month:02}" for year in (2001, 2002, 2003) for month in range(1, 13)
    ]
    old_times = [
        f"{month}-01 12:00:00"
        for month in months
        for _ in range(300 if "-08" in month else 50)
    ]
    histories = [("old", ", ".join(old_times)), ("new", "2023-06-01 12:00:00")]
    checkins_df = table(
        spark,
        "checkins",
        *({"business_id": id_, "date": dates} for id_, dates in histories),
    )

    rows = (
        forecast.forecast_checkins(checkins_df).where("business_id = 'new'").collect()
    )
    forecast_by_month = {
        row["month_start"].month: row["forecast_count"] for row in rows
    }
    assert forecast_by_month[8] > 3 * forecast_by_month[7]


def get_segmented_points(spark, data_dir, output_dir):
    users_pdf = pd.read_parquet(get_table_path(data_dir, "site_users"))
    counters = users_pdf.groupby("user_id")[list(segments.FEATURE_COLUMNS)].max()
    points = np.log1p(counters.astype(float).fillna(0).clip(lower=0))
    assignments = (
        segments.user_segments(spark, data_dir, output_dir)
        .toPandas()
        .set_index("user_id")
    )
    assert sorted(assignments.index) == sorted(points.index)
    return points, assignments.loc[points.index]


def test_users_are_assigned_to_nearest_centroid(spark, data_dir, tmp_path):
    points, assignments = get_segmented_points(spark, data_dir, str(tmp_path))
    centroids = points.groupby(assignments["segment"]).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert list(centroids.index) == list(range(6))
    assert np.allclose(
        assignments["distance"],
        distances[np.arange(len(assignments)), assignments["segment"]],
    )
    assert (distances.argmin(axis=1) == assignments["segment"]).mean() >= 0.95
    version_path = get_latest_version_path(spark, str(tmp_path), "segment_centres")
    saved_centroids = sorted(spark.read.parquet(version_path).collect())
    assert [row["size"] for row in saved_centroids] == list(
        np.bincount(assignments["segment"])
    )
    assert np.allclose([row["centre"] for row in saved_centroids], centroids)


def test_segments_explain_most_of_the_variance(spark, sample_dir, tmp_path):
    points, assignments = get_segmented_points(spark, sample_dir, str(tmp_path))
    assert (assignments["distance"] ** 2).sum() <= 0.35 * (
        (points - points.mean()) ** 2
    ).sum().sum()


def test_topics_separate_business_categories_and_classify_sentiment(spark, tmp_path):
    aspects_by_category = {
        "diner": ["soup", "pasta", "salad"],
        "garage": ["brakes", "tyres", "engine"],
    }
    # The reviews and the tip are synthetic test data.
    reviews = [
        review(
            "r", "u", f"{category}{i}", stars=stars, text=f"The {aspect} was {opinion}."
        )
        for category, aspects in aspects_by_category.items()
        for i in range(40)
        for aspect in aspects
        for stars, opinion in [(5.0, "great") if i % 2 else (1.0, "awful")] * 3
    ]
    tips = [
        {"business_id": "both", "text": "The soup was great! The engine was awful."},
        {},
    ]
    data_dir = write_tables(tmp_path, reviews=[*reviews, {}], tips=tips)

    themes_df = topics.review_topics(spark, data_dir).where(
        "business_id IN ('both', 'diner0')"
    )

    assert_rows(
        themes_df,
        [
            ("both", "soup, pasta, salad", 1, 1, 0, "praised"),
            ("both", "engine, brakes, tyres", 1, 0, 1, "blamed"),
            ("diner0", "soup, pasta, salad", 9, 0, 9, "blamed"),
        ],
    )


def make_synthetic_reviews(
    aspects_by_category: dict[str, list[str]], template: str, opinions: str
) -> list[dict]:
    """Generate positive and negative reviews for each of four businesses per category."""
    return [
        review(
            "r",
            "u",
            f"{category}-{i}",
            stars=stars,
            text=template.format(aspect, opinion),
        )
        for category, aspects in aspects_by_category.items()
        for i in range(4)
        for aspect in aspects
        for stars, opinion in zip((5.0, 1.0) * 2, opinions.split() * 2)
    ]


def extract_themes_from_reviews(spark, work_dir, reviews: list[dict]) -> set[frozenset]:
    topics.review_topics(spark, write_tables(work_dir, reviews=reviews), str(work_dir))
    themes_pdf = pd.read_parquet(
        f"{get_latest_version_path(spark, str(work_dir), 'topics')}/themes"
    )
    return set(map(frozenset, themes_pdf.groupby("theme")["word"].agg(list)))


def test_topics_handle_missing_articles_and_non_english_text(spark, tmp_path):
    english = {"diner": ["pizza", "soup", "salad"], "inn": ["bed", "view", "lobby"]}
    spanish = {
        "bar": ["comida", "terraza", "música"],
        "taller": ["rueda", "grúa", "pintura"],
    }
    reviews = make_synthetic_reviews(english, "{1} {0}.", "Great Awful")
    reviews += make_synthetic_reviews(spanish, "La {0} es {1}.", "excelente horrible")
    shared_aspects = dict.fromkeys(english | spanish, ["staff"])
    reviews += make_synthetic_reviews(shared_aspects, "{1} {0}!", "Great Awful")

    expected = [*english.values(), *spanish.values(), ["staff"]]
    assert extract_themes_from_reviews(spark, tmp_path, reviews) == set(
        map(frozenset, expected)
    )


def test_topics_scale_to_thousands_of_aspects(spark, tmp_path):
    aspects_by_category = {
        f"t{i}": [f"{letter}{i}" for letter in "abc"] for i in range(2000)
    }
    reviews = make_synthetic_reviews(aspects_by_category, "{0} was {1}", "great awful")
    assert extract_themes_from_reviews(spark, tmp_path, reviews) == set(
        map(frozenset, aspects_by_category.values())
    )


def extract_themes_from_counts(spark, mentions: np.ndarray) -> set[frozenset]:
    """Extract themes from a business-by-aspect count matrix, with most frequent aspects first."""
    entries = [
        (str(row), str(col), int(n)) for (row, col), n in np.ndenumerate(mentions) if n
    ]
    aspects = [(str(col), True, col) for col in range(mentions.shape[1])]
    themes_df = topics.discover_themes(
        spark.createDataFrame(
            entries, "business_id string, word string, mentions long"
        ),
        spark.createDataFrame(aspects, "word string, gathers boolean, position long"),
    )
    return {
        frozenset(map(int, words))
        for _, words in themes_df.toPandas().groupby("theme")["word"]
    }


def test_rare_aspect_pair_forms_own_theme_among_frequent_aspects(spark):
    mentions = np.zeros((60, 8), int)
    mentions[:40, :3], mentions[40:, 3:6], mentions[:3, 6:] = 30, 30, 2
    assert extract_themes_from_counts(spark, mentions) == set(
        map(frozenset, [(0, 1, 2), (3, 4, 5), (6, 7)])
    )


def test_themes_match_brute_force_pairwise_correlation(spark):
    rng = np.random.default_rng(1)
    mentions = rng.integers(1, 9, (70, 60)) * (
        rng.random((70, 60)) < rng.random((70, 1))
    )
    mentions = mentions[mentions.any(axis=1)]
    row_totals = mentions.sum(axis=1)
    covariances = np.cov(mentions.T / row_totals, aweights=np.sqrt(row_totals))
    std_devs = np.sqrt(covariances.diagonal())
    correlations = np.tril(covariances / np.outer(std_devs, std_devs), -1).round(6)

    roots = np.arange(60)
    for word_idx, row in enumerate(correlations):
        if row.max() >= max(
            0.85 * correlations[:, word_idx].max(), topics.MIN_CORRELATION
        ):
            roots[word_idx] = roots[row.argmax()]
    expected = {frozenset(np.flatnonzero(roots == root).tolist()) for root in roots}
    assert extract_themes_from_counts(spark, mentions) == expected


def test_single_category_yields_one_theme_per_neutral_word(spark, tmp_path):
    reviews = make_synthetic_reviews(
        {"diner": ["pizza", "staff"]}, "{1} {0}.", "Great Awful"
    )
    assert extract_themes_from_reviews(spark, tmp_path, reviews) == {
        frozenset(["pizza"]),
        frozenset(["staff"]),
    }


def load_business_categories(data_dir) -> dict[str, set]:
    categories = defaultdict(set)
    for row in load_rows(data_dir, "businesses"):
        if row["business_id"] is not None:
            categories[row["business_id"]] |= set(
                (row["categories"] or "").lower().split(", ")
            ) - {""}
    return categories


@pytest.mark.parametrize("samples", ["sample_dir", "large_sample_dir"])
def test_category_suggestions_meet_hit_rate_thresholds(spark, request, samples):
    data_dir = request.getfixturevalue(samples)
    listed_categories = load_business_categories(data_dir)
    suggestions_pdf = suggested_categories.category_suggestion_model(
        spark, data_dir
    ).toPandas()

    categorized_pdf = suggestions_pdf[
        suggestions_pdf["business_id"].map(lambda id_: bool(listed_categories[id_]))
    ]
    hit_rates = categorized_pdf.groupby("position")["is_listed"].mean()
    assert hit_rates[1] >= 0.9 and hit_rates.sum() >= 1.2


def test_suggests_three_categories_per_business_without_label_leakage(
    spark, awkward_dir, tmp_path
):
    def collect_suggestions(data_dir):
        rows_by_business = defaultdict(list)
        job = suggested_categories.category_suggestion_model
        for row in sorted(job(spark, data_dir).collect()):
            rows_by_business[row["business_id"]].append(row)
        return rows_by_business

    listed_categories = load_business_categories(awkward_dir)
    suggestions = collect_suggestions(awkward_dir)
    assert suggestions.keys() == listed_categories.keys()
    for business_id, rows in suggestions.items():
        assert [row["position"] for row in rows] == [1, 2, 3]
        assert len({row["category"] for row in rows}) == 3
        assert rows == sorted(rows, key=lambda row: -row["score"])
        assert all(
            row["is_listed"] == (row["category"] in listed_categories[business_id])
            for row in rows
        )

    tables = {
        name: load_rows(awkward_dir, name) for name in ("businesses", "reviews", "tips")
    }
    for row in tables["businesses"]:
        row["categories"] = None if row["business_id"] == "b0" else row["categories"]
    masked_suggestions = collect_suggestions(write_tables(tmp_path, **tables))
    assert [row[:4] for row in masked_suggestions["b0"]] == [
        row[:4] for row in suggestions["b0"]
    ]
