"""Tests for positive-unlabelled learning and toxicity scoring on held-out rows."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from highstreet.llm.corpus import text_or_empty
from highstreet.llm.positive_unlabelled import SparseExamples, fit_non_negative_risk
from highstreet.llm.toxicity import (
    drop_toxic,
    toxicity_scores,
    train_from_labels,
    train_toxicity_model,
)
from tests.llm.corpora import (
    Doc,
    create_corpus_df,
    make_edge_case_docs,
    prose,
    load_sample_rows,
)

# Made-up words stand in for insults.
INSULTS = ["grobnik", "Zarfling", "“mudwump”", "snerk!"]
TOXIC_IDS = range(100, 700, 6)


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def make_corpus() -> list[Doc]:
    def make_text(doc_id: int) -> str:
        insults = [INSULTS[doc_id // 6 % 4], INSULTS[doc_id // 24 % 4]] * (
            doc_id in TOXIC_IDS
        )
        return " ".join([prose(doc_id, 80), *insults])

    return [
        Doc(doc_id, make_text(doc_id)) for doc_id in range(100, 700)
    ] + make_edge_case_docs()


def test_unlabelled_positives_are_not_learned_as_negatives():
    has_feature = np.arange(1000) < 200
    examples = SparseExamples(
        np.flatnonzero(has_feature), np.zeros(200, int), np.ones(200)
    )
    is_confirmed = np.arange(1000) < 20

    params = fit_non_negative_risk(examples, is_confirmed, np.ones(1000, bool), 0.2, 1)
    assert ((examples.margins(*params, 1000) > 0) == has_feature).all()


def test_negative_class_risk_estimate_stays_non_negative():
    one_hot_examples = SparseExamples(np.arange(20), np.arange(20), np.ones(20))
    is_confirmed = np.arange(1000) < 20

    params = fit_non_negative_risk(
        one_hot_examples, is_confirmed, np.ones(1000, bool), 0.2, 20
    )
    losses = np.logaddexp(0, one_hot_examples.margins(*params, 1000))
    assert losses.mean() - 0.2 * losses[is_confirmed].mean() > -0.01


def test_classifies_held_out_documents(spark, large_sample_dir):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in load_sample_rows(large_sample_dir, "labels")
    }
    rows = toxicity_scores(spark, large_sample_dir).collect()

    assert len(rows) == len(load_sample_rows(large_sample_dir, "documents"))
    assert all(row.held_out == is_held_out(row.doc_id) for row in rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    clean_predictions, toxic_predictions = (
        [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        for label in (0, 1)
    )
    assert np.mean(toxic_predictions) > 0.9
    assert np.mean(clean_predictions) < 0.02


def test_filter_drops_unlabelled_toxic_rows_and_keeps_edge_case_rows(spark):
    labels = [(doc_id, None, int(doc_id in TOXIC_IDS)) for doc_id in range(100, 400)]
    labels += [(None, 1, 1), (9, 1, None), (106, 1, 0), (12345, 1, 1)]
    docs_df = create_corpus_df(spark, make_corpus())

    filtered_df = drop_toxic(
        docs_df, train_from_labels(docs_df, create_corpus_df(spark, labels, "labels"))
    )
    assert filtered_df.columns == docs_df.columns
    assert [row.doc_id for row in filtered_df.collect()] == [
        doc.doc_id for doc in make_corpus() if doc.doc_id not in list(TOXIC_IDS)
    ]


def test_held_out_labels_do_not_affect_training(spark):
    def train_model(flip: bool):
        flags = ((doc_id, doc_id in TOXIC_IDS) for doc_id in range(100, 700))
        labels = [
            (key, 1, int(is_toxic != (flip and is_held_out(key))))
            for key, is_toxic in flags
        ]
        return train_from_labels(
            create_corpus_df(spark, make_corpus()),
            create_corpus_df(spark, labels, "labels"),
        )

    baseline = train_model(False)
    flipped = train_model(True)
    assert baseline.lexicon.equals(flipped.lexicon)
    assert (baseline.weights.tolist(), baseline.bias) == (
        flipped.weights.tolist(),
        flipped.bias,
    )


def test_model_trained_on_bounded_sample_scores_full_texts(spark):
    positives_df = spark.createDataFrame(
        [(doc_id,) for doc_id in TOXIC_IDS], "doc_id bigint"
    )
    model = train_toxicity_model(
        create_corpus_df(spark, make_corpus()), positives_df, 1 / 6, 60, 400
    )

    texts = [None, "", prose("new", 2000), prose("new", 2000) + " GROBNIK snerk" * 20]
    scores_df = create_corpus_df(spark, [Doc(1, text) for text in texts]).select(
        model.score(F.col("text"))
    )
    assert [score >= 0.5 for (score,) in scores_df.collect()] == [
        False,
        False,
        False,
        True,
    ]


def test_lexicon_uses_all_documents_regardless_of_sample_size(spark):
    positives_df = spark.createDataFrame(
        [(doc_id,) for doc_id in TOXIC_IDS], "doc_id bigint"
    )
    full_model = train_toxicity_model(
        create_corpus_df(spark, make_corpus()), positives_df, 1 / 6
    )
    sampled_model = train_toxicity_model(
        create_corpus_df(spark, make_corpus() * 2), positives_df, 1 / 6, 5, 20
    )

    assert {"grobnik", "zarfling", "mudwump", "snerk"} <= set(
        sampled_model.lexicon.to_pylist()
    )
    assert sampled_model.lexicon.equals(full_model.lexicon)


@pytest.mark.parametrize("docs", [make_edge_case_docs(), []], ids=["odd", "empty"])
def test_scores_are_zero_without_labelled_positives(spark, docs):
    model = train_from_labels(
        create_corpus_df(spark, docs), create_corpus_df(spark, [], "labels")
    )
    scores = (
        create_corpus_df(spark, docs).select(model.score(text_or_empty())).collect()
    )
    assert scores == [(0.0,)] * len(docs)
