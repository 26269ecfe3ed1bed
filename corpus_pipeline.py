"""Tokenize a raw corpus: filter, deduplicate, decontaminate, mix and encode documents.

Each stage consumes the full output of the previous one. All but the last preserve the input schema
and leave edge-case rows to the underlying operators. Documents are materialized to shared scratch
storage between stages, so losing an executor never recomputes an earlier stage.
"""

from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from highstreet.llm.corpus import repartition_if_small, read_corpus_table, stored
from highstreet.llm.decontamination import drop_contaminated
from highstreet.llm.mixing import round_robin_weights, mix_sources
from highstreet.llm.simhash import drop_near_duplicates
from highstreet.llm.token_store import read_token_store, write_token_store
from highstreet.llm.toxicity import drop_toxic, train_from_labels
from highstreet.session import build_session
from highstreet.sources.scratch import make_scratch_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on ``docs`` and the ``labels`` table."""
    return drop_toxic(
        docs, train_from_labels(docs, read_corpus_table(spark, data_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one document per group of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample and downsample documents to round-robin source weights (1, 2, 3, 1, 2, ...)."""
    return mix_sources(docs, round_robin_weights())


def encode(
    spark: SparkSession, docs: DataFrame, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token ids to a new token store (a scratch path by default) and read them back."""
    path = output_dir or make_scratch_path(spark, "tokens")
    write_token_store(docs, path)
    return read_token_store(spark, path)


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("token_ids", encode),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the token ids of the mixed corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    previous_table = None
    for _, stage in STAGES[:-1]:
        table = stored(stage(spark, repartition_if_small(docs), data_dir))
        if previous_table:
            previous_table.discard()
        docs, previous_table = table.rows, table
    return encode(spark, docs, data_dir, output_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the token store"
    )
    options = parser.parse_args(argv)
    tokens = run(build_session(), options.data, options.output)
    tokens.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
