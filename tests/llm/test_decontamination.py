"""Tests for containment search against a brute-force comparison of all document-item pairs."""

import pytest

from highstreet.llm.decontamination import drop_contaminated, flag_contaminated
from tests.llm.corpora import (
    Doc,
    edited,
    create_corpus_df,
    make_edge_case_docs,
    prose,
    load_sample_rows,
    tokenize,
)
from tests.support.comparing import assert_rows

EDGE_CASE_ITEMS = [
    (1001, " ".join(prose("story", 400).split()[380:])),
    (1001, " ".join(prose("repeated row", 150).split()[5:10])),
    (None, prose("no id", 20)),
    (1002, None),
    (1003, "?!"),
    (1004, "one"),
    (1005, "the"),
]


def shingles(text: str | None) -> set[tuple]:
    words = tokenize(text)
    return set(zip(*(words[offset:] for offset in range(min(5, len(words))))))


def compute_expected_rows(
    docs: list[Doc], items: list[tuple], threshold: float = 0.8
) -> list[tuple]:
    item_shingles = [
        (item_id, shingles(text)) for item_id, text in items if shingles(text)
    ]
    rows = []
    for doc in docs:
        doc_shingles = shingles(doc.text)
        scores = [
            (item_id, len(ngrams & doc_shingles) / len(ngrams))
            for item_id, ngrams in item_shingles
        ]
        matches = [(item_id, score) for item_id, score in scores if score >= threshold]
        ids = sorted(
            {item_id for item_id, _ in matches}, key=lambda key: (key is not None, key)
        )
        rows.append(
            (
                doc.doc_id,
                bool(matches),
                max([0.0, *(score for _, score in matches)]),
                ids,
            )
        )
    return rows


def test_flags_match_brute_force(spark, sample_dir, docs):
    items = [
        tuple(row.values()) for row in load_sample_rows(sample_dir, "benchmark")
    ] + EDGE_CASE_ITEMS
    flags_df = flag_contaminated(
        create_corpus_df(spark, docs), create_corpus_df(spark, items, "benchmark")
    )
    assert_rows(flags_df, compute_expected_rows(docs, items))


@pytest.mark.parametrize(
    ("least", "max_broadcast_entries"), [(0.8, 0), (0.5, 10**6), (1.0, 10**6)]
)
def test_no_false_negatives_near_threshold(spark, least, max_broadcast_entries):
    instruction = "answer the following question in one word"
    items = [(size, f"{instruction} {prose(size, size)}") for size in range(2, 130, 3)]
    docs = [
        Doc(
            100 * size + num_edits,
            f"{prose('head', 20)} {edited(text, size, num_edits)} end",
        )
        for size, text in items
        for num_edits in range(7)
    ]
    docs += [Doc(-size, text.rsplit(" ", (size + 3) // 5)[0]) for size, text in items]

    flags_df = flag_contaminated(
        create_corpus_df(spark, docs),
        create_corpus_df(spark, items, "benchmark"),
        min_containment=least,
        max_broadcast_entries=max_broadcast_entries,
    )
    assert_rows(flags_df, compute_expected_rows(docs, items, least))


@pytest.mark.parametrize("items", [EDGE_CASE_ITEMS[::2], []], ids=["odd", "empty"])
def test_drop_contaminated_keeps_exactly_the_clean_rows(spark, items):
    docs_df = create_corpus_df(spark, make_edge_case_docs())
    clean_df = drop_contaminated(docs_df, create_corpus_df(spark, items, "benchmark"))

    assert clean_df.dtypes == docs_df.dtypes
    flags = compute_expected_rows(make_edge_case_docs(), items)
    expected = [
        doc
        for doc, (_, is_flagged, *_) in zip(make_edge_case_docs(), flags)
        if not is_flagged
    ]
    assert_rows(clean_df.select(*Doc._fields), expected)
