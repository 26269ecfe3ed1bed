"""Tests for the longest-match automaton against a greedy reference and ``tokenizers``."""

import os

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from highstreet.llm.token_counts import LongestMatchAutomaton, count_tokens
from highstreet.llm.vocabularies import read_word_pieces
from tests.llm.corpora import Doc, create_corpus_df
from tests.support.comparing import assert_rows
from tests.support.plans import get_physical_plan

TOKEN_BYTES_STRATEGY = st.text("abc", min_size=1, max_size=5).map(str.encode)


def count_tokens_greedily(word: bytes, vocab: set[bytes]) -> int:
    suffix, count = b" " + word, 0
    while suffix:
        length = next(
            (n for n in range(min(len(suffix), 130), 0, -1) if suffix[:n] in vocab), 0
        )
        if not length:
            return 0
        suffix, count = suffix[length:], count + 1
    return count


@given(
    st.sets(TOKEN_BYTES_STRATEGY),
    st.sets(TOKEN_BYTES_STRATEGY, min_size=3),
    st.lists(TOKEN_BYTES_STRATEGY, min_size=1),
)
def test_automaton_counts_match_greedy_reference(
    initial_pieces, continuation_pieces, fragments
):
    vocab = {b" " + piece for piece in initial_pieces} | continuation_pieces
    automaton = LongestMatchAutomaton.of(vocab)
    for word in [
        *fragments,
        b"".join(fragments),
        b"".join([*initial_pieces, *continuation_pieces]),
    ]:
        assert automaton.count_pieces(word) == count_tokens_greedily(word, vocab)


def test_document_token_counts_match_greedy_reference(spark, docs):
    vocab = set(read_word_pieces())
    doc_words = [(doc.text or "").encode().split() for doc in docs]
    counts = {
        word: count_tokens_greedily(word, vocab) for word in set().union(*doc_words)
    }

    counts_df = count_tokens(create_corpus_df(spark, docs), vocab)
    assert "Exchange" not in get_physical_plan(counts_df)
    assert_rows(
        counts_df,
        [
            (doc.doc_id, len(words), sum(map(counts.get, words)), 0)
            for doc, words in zip(docs, doc_words)
        ],
    )


def test_token_counts_match_wordpiece_tokenizer(spark, tmp_path):
    tokens = ["[UNK]", "a", "abcdx", "é", "##b", "##c", "##cdy", "##dz", "##é"]
    tokenizer = Tokenizer(
        models.WordPiece({token: i for i, token in enumerate(tokens)})
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / "pieces.json"))
    texts = ["abcdz", "abcdx abcdy", "abcd b è", "éé\taéb"]

    docs_df = create_corpus_df(spark, [Doc(*row) for row in enumerate(texts)])
    counts_df = count_tokens(docs_df, read_word_pieces(str(tmp_path / "pieces.json")))
    doc_token_ids = [tokenizer.encode(text).ids for text in texts]
    expected = [
        (doc_id, len(ids), ids.count(0)) for doc_id, ids in enumerate(doc_token_ids)
    ]
    assert_rows(counts_df.drop("n_words"), expected)


def test_decodes_byte_level_pieces_and_rejects_unsupported_tokenizers():
    assert {b" the", b"\n", " é".encode(), b"\xff"} < set(read_word_pieces())
    with pytest.raises(ValueError, match="byte-level"):
        read_word_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
