"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Hashable, Iterable, Sequence
from typing import NamedTuple

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.llm.corpus import CORPUS_SCHEMAS
from highstreet.sources.tables import get_table_path

# Column names that the operators use internally.
CLASHING_COLUMNS = """
    key row copies data start end size position weight target fingerprint score toxic signatures
    class_id set_id shard block digest item_id shingle host cohort cohorts _key_hash a.b
""".split()


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"
    n_chars: int | None = None


def prose(seed: Hashable, num_words: int, vocab_size: int = 5000) -> str:
    """Generate deterministic text from synthetic words mixed with stop words."""
    rng = random.Random(str(seed))
    stop_words = ["the", "a", "of"]
    return " ".join(
        (
            rng.choice(stop_words)
            if rng.random() < 0.25
            else f"w{rng.randrange(vocab_size)}"
        )
        for _ in range(num_words)
    )


def edited(text: str, seed: Hashable, num_edits: int) -> str:
    """Return the text with up to `num_edits` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_docs() -> list[Doc]:
    """Build docs with nulls, empty and very long text, duplicate rows and IDs, and near-duplicates."""
    story = prose("story", 400)
    return [
        Doc(None, None, None, None),
        Doc(None, prose("no id", 120)),
        Doc(None, story, source="news"),
        Doc(-7, ""),
        Doc(1, None, source=None),
        Doc(2, " \t\r\n\x0b\x0c", source=""),
        Doc(3, "One"),
        Doc(4, "TWO words é  ÉÈ  <|endoftext|>  x \n", lang=None),
        Doc(5, "日本語のテキスト 😀\x00 " * 40, source="Ünï"),
        Doc(6, story),
        Doc(7, story.upper(), source="news"),
        Doc(8, edited(story, 1, 1), source=None),
        *[Doc(9, prose("repeated row", 150), source="news")] * 3,
        Doc(10, prose("first of an id", 90)),
        Doc(10, prose("second of an id", 90)),
        Doc(11, "z" * 3000),
        Doc(2**62, prose("very long", 40_000) + " " + story, source="books"),
        *(
            Doc(20 + index, prose(index, 30 + index), source="books")
            for index in range(30)
        ),
    ]


def create_corpus_df(
    spark: SparkSession, rows: Iterable[Sequence], table: str = "documents"
) -> DataFrame:
    """Create a corpus DataFrame in up to three partitions, with columns to test name collisions."""
    df = spark.createDataFrame(list(map(tuple, rows)), CORPUS_SCHEMAS[table]).coalesce(
        3
    )
    extra_columns = (name for name in CLASHING_COLUMNS if name not in df.columns)
    return df.select(
        "*", *(F.create_map(F.lit(1), F.lit(2)).alias(name) for name in extra_columns)
    )


def load_sample_rows(data_dir: str, table: str) -> list[dict]:
    """Read a table's rows without Spark."""
    return pq.read_table(get_table_path(data_dir, table)).to_pylist()


def load_sample_docs(data_dir: str) -> list[Doc]:
    return [Doc(**row) for row in load_sample_rows(data_dir, "documents")]


def tokenize(text: str | None) -> list[str]:
    """Split text into lowercase alphanumeric tokens."""
    return re.findall(r"[^\W_]+", (text or "").lower())


def find_component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest non-null ID in each position's connected component."""
    components = [{position} for position in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            for position in list(components[right]):
                components[position] = components[left]
    return [
        min({ids[i] for i in component} - {None}, default=None)
        for component in components
    ]
