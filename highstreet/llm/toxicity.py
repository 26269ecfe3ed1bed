"""Score document toxicity with a model trained on confirmed toxic examples and unlabelled text.

Terms are words and their stems. Spark selects the terms that are significantly more frequent in
confirmed examples than in the corpus, and a linear model is fitted on them with the non-negative
positive-unlabelled risk. No document is assumed to be non-toxic. Scoring depends only on the text
and requires no shuffle.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.llm.corpus import (
    select_id_and_text,
    read_corpus_table,
    read_documents,
    stored,
    text_or_empty,
)
from highstreet.llm.positive_unlabelled import (
    SparseExamples,
    fit_non_negative_risk,
    sigmoid,
)
from highstreet.llm.text_batches import (
    EncodedWords,
    encode_alphanumeric_words,
    slice_bounds,
    slice_text_batches,
)
from highstreet.operators.joins import spread

MAX_POSITIVES = 10_000
MAX_UNLABELLED = 40_000
REJECTION_SCORE = 0.5
NUM_FOLDS = 5

_STEM_LENGTH = 5
# Minimum denominator for term frequencies, so that short texts do not inflate them.
_MIN_WORDS = 200
# Likelihood-ratio threshold. About one term in 10,000 exceeds it by chance.
_MIN_EVIDENCE = 14.0


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with one log-odds weight per lexicon term. Stems end in ``*``."""

    lexicon: pa.Array
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return the toxicity probability. Texts with no lexicon terms get the lowest score."""

        @F.arrow_udf("double")
        def score_batch(texts: pa.Array) -> pa.Array:
            texts, margins = texts.fill_null(""), np.zeros(len(texts))
            for rows in slice_bounds(texts):
                features = _extract_features(texts[rows], self.lexicon)
                margins[rows] = features.margins(
                    self.weights, self.bias, rows.stop - rows.start
                )
            return pa.array(sigmoid(margins))

        return score_batch(text)


def train_toxicity_model(
    docs: DataFrame,
    positive_ids: DataFrame,
    prior: float,
    max_positives: int = MAX_POSITIVES,
    max_unlabelled: int = MAX_UNLABELLED,
) -> ToxicityModel:
    """Train with the documents in ``positive_ids`` as positives and all documents as unlabelled.

    ``prior`` is the fraction of toxic documents in the corpus. The lexicon is built from all
    documents, deduplicated by id. The weights are fitted on at most ``max_positives`` positive and
    ``max_unlabelled`` unlabelled documents, sampled by id hash and excluding null ids. If there
    are no positives, the model scores every text 0.
    """
    if not 0 < prior < 1:
        raise ValueError("the prior must lie strictly between 0 and 1")
    docs = select_id_and_text(docs)
    positive_ids = positive_ids.select("doc_id").distinct()
    flagged_docs = _flag_documents(docs, positive_ids)
    num_positives, num_unlabelled = flagged_docs.agg(
        F.count_if("is_positive"), F.count("*")
    ).first()
    if not num_positives:
        return ToxicityModel(pa.array([], pa.string()), np.zeros(0), -math.inf)

    lexicon = _select_discriminative_terms(flagged_docs, num_positives, num_unlabelled)
    sample = stored(_draw_sample(docs, positive_ids, max_positives, max_unlabelled))
    featurize = partial(_extract_feature_batches, lexicon=lexicon)
    features = sample.rows.mapInArrow(
        featurize, "doc_id bigint, term bigint, value double"
    ).toArrow()
    features = features.sort_by([("doc_id", "ascending"), ("term", "ascending")])
    flags = sample.rows.drop("text").toArrow().sort_by("doc_id")
    sample.discard()

    rows = np.searchsorted(flags["doc_id"].to_numpy(), features["doc_id"].to_numpy())
    examples = SparseExamples(
        rows, features["term"].to_numpy(), features["value"].to_numpy()
    )
    is_positive = flags["is_positive"].to_numpy()
    is_unlabelled = flags["is_unlabelled"].to_numpy()
    params = fit_non_negative_risk(
        examples, is_positive, is_unlabelled, prior, len(lexicon)
    )
    return ToxicityModel(lexicon, *params)


def is_held_out() -> Column:
    """Return whether a row is held out for evaluation: one id in five, excluding null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)


def train_from_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on the documents that are not held out. An id is positive if any label is toxic.

    Non-toxic labels are used only to estimate the prior. If there are none, the prior falls back
    to its lower bound, the fraction of documents confirmed as toxic.
    """
    docs = select_id_and_text(docs).filter(~is_held_out())
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )
    train_labels = stored(
        docs.select("doc_id").distinct().join(doc_labels, "doc_id", "left"),
        toxic=F.count_if(F.col("toxic") == 1),
        labelled=F.count("toxic"),
        total=F.count("*"),
    )
    toxic, labelled, total = (
        train_labels.figures[name] for name in ("toxic", "labelled", "total")
    )
    prior = (toxic + 0.5) / ((labelled if labelled > toxic else total) + 1)
    return train_toxicity_model(docs, train_labels.rows.filter("toxic = 1"), prior)


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Keep the rows that score below ``REJECTION_SCORE``, including duplicates."""
    return docs.filter(model.score(text_or_empty()) < REJECTION_SCORE)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those held out from training."""
    docs = read_documents(spark, data_dir)
    model = train_from_labels(docs, read_corpus_table(spark, data_dir, "labels"))
    scored_docs = docs.select(
        "doc_id",
        is_held_out().alias("held_out"),
        model.score(text_or_empty()).alias("score"),
    )
    return scored_docs.withColumn(
        "predicted", (F.col("score") >= REJECTION_SCORE).cast("int")
    )


def _flag_documents(docs: DataFrame, positive_ids: DataFrame) -> DataFrame:
    """Deduplicate by id (by text hash for null ids) and add the positive and unlabelled flags."""
    digest = F.when(F.isnull("doc_id"), F.xxhash64("text")).alias("digest")
    join_key = F.struct("doc_id", digest).alias("key")
    positive_key = F.struct(F.col("doc_id").cast("bigint"), F.lit(None).cast("bigint"))
    positives = positive_ids.select(
        positive_key.cast("struct<doc_id: bigint, digest: bigint>")
    )
    return (
        docs.groupBy(join_key)
        .agg(F.min("text").alias("text"))
        .join(
            positives.toDF("key").withColumn("is_confirmed", F.lit(True)), "key", "left"
        )
        .selectExpr(
            "text", "is_confirmed IS NOT NULL AS is_positive", "true AS is_unlabelled"
        )
    )


def _draw_sample(
    docs: DataFrame, positive_ids: DataFrame, max_positives: int, max_unlabelled: int
) -> DataFrame:
    def sample_ids(ids: DataFrame, limit: int, is_positive: bool) -> DataFrame:
        sampled_ids = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
        return sampled_ids.withColumn("is_positive", F.lit(is_positive))

    ids = docs.select("doc_id").dropna().distinct()
    positives = sample_ids(
        ids.join(positive_ids, "doc_id", "left_semi"), max_positives, True
    )
    flags = (
        positives.union(sample_ids(ids, max_unlabelled, False))
        .groupBy("doc_id")
        .agg(F.some("is_positive"), ~F.every("is_positive"))
        .toDF("doc_id", "is_positive", "is_unlabelled")
    )
    grouped_docs = docs.join(F.broadcast(flags), "doc_id").groupBy(*flags.columns)
    return spread(grouped_docs.agg(F.min("text").alias("text")), "doc_id")


def _select_discriminative_terms(
    docs: DataFrame, num_positives: int, num_unlabelled: int
) -> pa.Array:
    """Select statistically significant terms found in at least twice the expected positives."""
    observed = F.col("in_positives")
    expected = F.greatest("in_unlabelled", F.lit(1)) * num_positives / num_unlabelled
    deviance = 2 * (observed * F.log(observed / expected) - (observed - expected))
    terms = stored(
        docs.mapInArrow(
            _count_document_frequencies,
            "term string, in_positives double, in_unlabelled double",
        )
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in ("in_positives", "in_unlabelled")))
        .filter(
            (observed >= 2) & (observed >= 2 * expected) & (deviance >= _MIN_EVIDENCE)
        )
    )
    lexicon = terms.rows.select("term").toArrow()["term"].combine_chunks().sort()
    terms.discard()
    return lexicon


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each term's positive and unlabelled document frequencies for each slice."""
    for batch in slice_text_batches(batches):
        words = encode_alphanumeric_words(batch["text"])
        terms = (
            pa.concat_arrays(_get_words_and_stems(words.vocabulary))
            .unique()
            .drop_null()
        )
        rows, columns, _ = _count_terms(words, terms)
        doc_freqs = [
            np.bincount(columns, np.asarray(batch[flag])[rows], len(terms)).astype(
                float
            )
            for flag in ("is_positive", "is_unlabelled")
        ]
        yield pa.record_batch(
            [terms, *doc_freqs], ["term", "in_positives", "in_unlabelled"]
        )


def _extract_feature_batches(
    batches: Iterable[pa.RecordBatch], lexicon: pa.Array
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        rows, terms, values = _extract_features(batch["text"], lexicon)
        doc_ids = batch["doc_id"].take(rows)
        yield pa.record_batch({"doc_id": doc_ids, "term": terms, "value": values})


def _extract_features(texts: pa.Array, lexicon: pa.Array) -> SparseExamples:
    """Compute the square root of each lexicon term's length-normalized frequency in each text."""
    words = encode_alphanumeric_words(texts)
    rows, columns, counts = _count_terms(words, lexicon)
    term_freqs = counts * _MIN_WORDS / np.maximum(words.lengths[rows], _MIN_WORDS)
    return SparseExamples(rows, columns, np.sqrt(term_freqs))


def _get_words_and_stems(vocabulary: pa.Array) -> list[pa.Array]:
    """Return the words and their stems. Words shorter than ``_STEM_LENGTH`` have a null stem."""
    prefixes = pc.utf8_slice_codeunits(vocabulary, 0, _STEM_LENGTH)
    stems = pc.utf8_rpad(prefixes, _STEM_LENGTH + 1, "*")
    has_stem = pc.greater_equal(pc.utf8_length(vocabulary), _STEM_LENGTH)
    return [vocabulary, pc.if_else(has_stem, stems, None)]


def _count_terms(words: EncodedWords, lexicon: pa.Array) -> SparseExamples:
    rows = np.repeat(np.arange(len(words.lengths)), words.lengths)
    flat_indices = []
    for terms in _get_words_and_stems(words.vocabulary):
        columns = pc.index_in(terms, lexicon).fill_null(-1).to_numpy()[words.codes]
        in_lexicon = columns >= 0
        flat_indices.append(rows[in_lexicon] * len(lexicon) + columns[in_lexicon])
    unique_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    return SparseExamples(*np.divmod(unique_indices, len(lexicon)), counts)
