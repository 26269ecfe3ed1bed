"""SpotSigs fingerprints (Theobald et al., 2008).

A spot signature consists of an anchor (an article or a form of "to be") and the chain of content
words that follows it. Anchors are common in prose but rare in menus, tables and ads, so a page's
signature set represents its main content. Signature sets are compared by Jaccard similarity.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from highstreet.llm.corpus import select_id_and_text
from highstreet.llm.set_matching import MIN_SIMILARITY, jaccard, with_similarity_classes
from highstreet.llm.words import let, tokenize_words

CHAIN_LENGTH = 2
# Prose rarely has more than this many consecutive words without an anchor.
MAX_PROSE_GAP = 24

# Articles and forms of "to be" in English, German, French and Spanish.
ANCHORS = """
    a an the am is are was were be been
    der die das den dem ein eine einen ist sind war
    le la les un une des est sont
    el los las una es son
""".split()

# The most common conjunctions, prepositions and pronouns in the same languages.
STOP_WORDS = """
    and or but of to in on at by for with from as it this that not
    und oder von zu mit auf für als im sich nicht
    et ou de du au à en dans sur pour par avec que qui pas
    y o del al con por para se no lo
""".split()


def spot_signatures(
    text: Column,
    chain_length: int = CHAIN_LENGTH,
    anchors: Sequence[str] = ANCHORS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> Column:
    """Return the sorted 64-bit hashes of a text's distinct spot signatures.

    Chains skip anchors and stop words, and may be truncated at the end of the text. The start of
    the text also counts as an anchor. If a run without anchors exceeds ``MAX_PROSE_GAP`` words or
    covers the whole text (e.g. a table or an unsupported language), a chain starts at every content
    word in that run. Only null texts and texts with no words have no signatures.
    """

    def is_common(word: Column) -> Column:
        return word.isin(*anchors, *stop_words)

    def build_signatures(words: Column, content_words: Column) -> Column:
        def hash_chain(anchor: Column, chain_start: Column) -> Column:
            return F.xxhash64(
                anchor,
                *(F.get(content_words, chain_start + i) for i in range(chain_length)),
            )

        def make_spot(position: Column, chain_start: Column) -> Column:
            return F.struct(position.alias("at"), chain_start.alias("first"))

        def make_spot_if_anchor(
            position: Column, common_words_before: Column
        ) -> Column:
            return F.when(
                words[position].isin(*anchors),
                make_spot(position, position - common_words_before),
            )

        def hash_gap_chains(start: Column, end: Column) -> Column:
            gap_length = end["at"] - start["at"] - 1
            needs_fallback = (gap_length > MAX_PROSE_GAP) | (
                gap_length == F.size(words)
            )
            gap_words = F.slice(
                content_words, start["first"] + 1, end["first"] - start["first"]
            )
            gap_hashes = F.transform(
                gap_words, lambda word, i: hash_chain(word, start["first"] + i + 1)
            )
            return F.when(needs_fallback, gap_hashes).otherwise(F.array())

        def hash_all_chains(spots: Column) -> Column:
            starts = F.concat(F.array(make_spot(F.lit(-1), F.lit(0))), spots)
            ends = F.concat(
                spots, F.array(make_spot(F.size(words), F.size(content_words)))
            )
            anchor_hashes = F.transform(
                spots, lambda spot: hash_chain(words[spot["at"]], spot["first"])
            )
            return F.concat(
                anchor_hashes, F.flatten(F.zip_with(starts, ends, hash_gap_chains))
            )

        positions = F.sequence(F.lit(0), F.size(words) - 1)
        spots = F.transform(
            F.filter(positions, lambda i: is_common(words[i])), make_spot_if_anchor
        )
        hashes = let(F.array_compact(spots), hash_all_chains)
        return F.sort_array(
            F.array_union(hashes, F.array(hash_chain(words[0], F.lit(0))))
        )

    def extract_signatures(words: Column) -> Column:
        content_words = F.filter(words, lambda word: ~is_common(word))
        signatures = let(
            content_words, lambda bound_content: build_signatures(words, bound_content)
        )
        return F.when(F.size(words) > 0, signatures).otherwise(F.array())

    return let(tokenize_words(text), extract_signatures)


def format_signatures(signatures: Column) -> Column:
    """Format a set of signatures as space-separated hex values."""
    return F.array_join(
        F.transform(signatures, lambda signature: F.hex(signature)), " "
    )


def compare_texts(rows: DataFrame, *other_columns: str) -> DataFrame:
    """Replace ``text`` with its ``signatures`` and compare it with other text columns.

    Each other column ``x`` is replaced by ``x_signatures`` and ``near_x``, the Jaccard similarity.
    """
    other_signatures = {
        f"{name}_signatures": spot_signatures(F.col(name)) for name in other_columns
    }
    signatures = F.col("signatures")
    return (
        rows.withColumns(
            {"signatures": spot_signatures(F.col("text")), **other_signatures}
        )
        .withColumns(
            {
                f"near_{name}": jaccard(signatures, F.col(f"{name}_signatures"))
                for name in other_columns
            }
        )
        .drop("text", *other_columns)
    )


def group_by_spot_signatures(
    docs: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return each row's ``signatures`` and near-duplicate ``class_id``.

    Texts with no words form a single class. See :func:`with_similarity_classes`.
    """
    return with_similarity_classes(
        compare_texts(select_id_and_text(docs)), min_similarity
    )
