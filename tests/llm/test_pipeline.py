"""End-to-end tests for the corpus pipeline stages."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from highstreet.llm.corpus import read_corpus_table, stored
from highstreet.llm.token_store import read_token_store
from tests.llm.corpora import create_corpus_df, make_edge_case_docs, load_sample_rows


def test_each_stage_processes_previous_stage_output(
    spark, sample_dir, tmp_path, monkeypatch
):
    docs_df = read_corpus_table(spark, sample_dir, "documents")
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, sample_dir)).rows
        stage_outputs[name] = docs_df.collect()
    non_toxic, deduplicated, decontaminated, mixed = (
        set(rows) for rows in stage_outputs.values()
    )

    assert non_toxic > deduplicated > decontaminated > mixed
    labels = {
        row["doc_id"]: row["toxic"] for row in load_sample_rows(sample_dir, "labels")
    }
    retained_counts = Counter(labels.get(row.doc_id) for row in non_toxic)
    total_counts = Counter(labels.values())
    assert (
        retained_counts[0] > 0.98 * total_counts[0]
        and retained_counts[1] < 0.4 * total_counts[1]
    )
    assert len({row.text for row in deduplicated}) == len(deduplicated)
    items = [row["text"] for row in load_sample_rows(sample_dir, "benchmark")]
    assert not any(item in row.text for row in decontaminated for item in items)
    assert len(stage_outputs["mixing"]) > len(mixed)

    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    corpus_pipeline.main(["--data", sample_dir, "--output", str(tmp_path / "tokens")])
    tokens = (
        read_token_store(spark, str(tmp_path / "tokens")).orderBy("start").collect()
    )
    assert [row.doc_id for row in tokens] == sorted(
        row.doc_id for row in stage_outputs["mixing"]
    )


@pytest.mark.parametrize("rows", [make_edge_case_docs(), []], ids=["odd", "empty"])
def test_all_stages_handle_edge_case_rows(spark, sample_dir, rows):
    docs_df = create_corpus_df(spark, rows)
    *filters, (_, encode) = corpus_pipeline.STAGES
    for _, stage in filters:
        docs_df = stored(stage(spark, docs_df, sample_dir)).rows
        assert docs_df.dtypes == create_corpus_df(spark, rows).dtypes

    tokens_df = encode(spark, docs_df, sample_dir)
    assert (
        tokens_df.filter(F.element_at("token_ids", -1) == 0).count() == docs_df.count()
    )
    assert bool(docs_df.count()) == bool(rows)
