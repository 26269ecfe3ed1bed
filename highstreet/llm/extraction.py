"""Main text extraction from web pages by wrapper induction over the pages of each host.

Each host is split into cohorts of a few dozen pages, which are distributed across the cluster and
aligned independently. Constant and rotating content is detected from all pages of the host:

1. The wrapper of one cohort becomes the host's outline, which gives all cohorts the same slot keys.
2. Spark counts distinct articles per slot, and per text in each slot, across the whole host.
3. Each cohort is aligned again and its text is extracted using those counts.

Aligning twice avoids persisting the parsed pages. A single-cohort host needs only the last step.
"""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from hashlib import blake2b
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.llm.corpus import read_corpus_table, stored
from highstreet.llm.text_batches import slice_bounds
from highstreet.llm.wrappers import (
    Slot,
    SlotStats,
    Wrapper,
    article_key,
    induce_wrapper,
)
from highstreet.operators.joins import skew_join, spread

PAGES_PER_COHORT = 32

# The host of a URL, without user, port or a leading "www.".
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(?:www\.)?([^/?#:\s]+)"
_RESULT_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
)
_OBSERVATIONS_SCHEMA = pa.schema(
    dict.fromkeys(["cohort", "slot", "text", "article"], pa.int64())
)

# Maps a cohort's guide (host-level metadata, empty for small hosts) and pages to a record batch.
_CohortReader = Callable[[dict, list[dict]], pa.RecordBatch]


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    return F.nullif(F.regexp_extract(F.lower(url), _HOST_PATTERN, 1), F.lit(""))


def extract_main_text(
    pages: DataFrame, pages_per_cohort: int = PAGES_PER_COHORT
) -> DataFrame:
    """Extract ``text`` and ``n_chars`` for each row of ``page_id``, ``url`` and ``html``.

    The text is the article's blocks, including the headline, joined by newlines. It is empty if the
    page has no article or its HTML is null. A page with no host, or the only page of its host, has
    no pages to compare against and is extracted from its own structure. Duplicate rows each get a
    result but count as one page. Other columns are ignored.
    """
    rows = pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        F.coalesce("html", F.lit("")).alias("html"),
        extract_host(F.col("url")).alias("host"),
    )
    host_sizes = rows.groupBy("host").agg(
        F.ceil(F.count("*") / pages_per_cohort).alias("cohorts")
    )
    large_hosts = stored(host_sizes.filter("cohorts > 1")).rows

    row_hash = F.xxhash64("page_id", "url", "html")
    bucket = F.when(F.isnull("host"), row_hash).otherwise(
        F.pmod(row_hash, F.coalesce("cohorts", F.lit(1)))
    )
    bucketed = skew_join(rows, large_hosts, "host", "left").withColumn("number", bucket)
    bucketed = bucketed.withColumn("cohort", F.xxhash64("host", "number"))
    large_host_pages = bucketed.filter("cohorts > 1")
    map_cohorts = partial(_map_cohorts, max_pages=4 * pages_per_cohort)

    cohorts = stored(large_host_pages.select("host", "cohort").distinct()).rows
    first_cohorts = cohorts.groupBy("host").agg(F.min("cohort").alias("cohort"))
    first_cohort_pages = skew_join(
        rows, large_hosts.join(first_cohorts, "host"), "host"
    ).filter(F.xxhash64("host", bucket) == F.col("cohort"))
    outlines = stored(
        map_cohorts(
            first_cohort_pages, None, _build_outline, "cohort bigint, outline string"
        )
        .join(first_cohorts, "cohort")
        .groupBy("host")
        .agg(
            F.max(F.struct(F.length("outline"), "outline"))["outline"].alias("outline")
        )
    ).rows
    guides = skew_join(cohorts, outlines, "host")
    schema = "cohort bigint, slot bigint, text bigint, article bigint"
    observations = stored(map_cohorts(large_host_pages, guides, _sightings, schema))
    slot_counts = stored(_aggregate_slot_counts(observations.rows)).rows
    observations.discard()

    guides = guides.join(slot_counts, "cohort")
    texts = map_cohorts(
        bucketed,
        guides,
        _extract_cohort_texts,
        "page_id bigint, url string, text string",
    )
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def _aggregate_slot_counts(observations: DataFrame) -> DataFrame:
    """Return host-wide slot counts (``tallies``) per ``cohort``. Duplicate articles count once."""
    counts = observations.groupBy("slot", "text").agg(
        F.count_distinct("article").alias("articles")
    )
    slot_totals = counts.groupBy("slot").agg(
        F.expr("max(articles)").alias("pages"),
        F.expr("sum(if(text IS NOT NULL, articles, 0))").alias("shown"),
        F.expr("sum(if(text IS NOT NULL AND articles > 1, articles, 0))").alias(
            "recurring"
        ),
    )
    majority_texts = (
        skew_join(
            counts.filter("text IS NOT NULL AND articles > 1"), slot_totals, "slot"
        )
        .filter("2 * articles > pages")
        .groupBy("slot")
        .agg(F.collect_list(F.array("text", "articles")).alias("usual"))
    )
    slot_stats = slot_totals.filter("shown > 0").join(majority_texts, "slot", "left")
    cohort_slots = (
        observations.filter("text IS NULL").select("cohort", "slot").distinct()
    )
    stats_list = F.collect_list(F.struct(*slot_stats.columns)).alias("tallies")
    return skew_join(cohort_slots, slot_stats, "slot").groupBy("cohort").agg(stats_list)


def _map_cohorts(
    pages: DataFrame,
    guides: DataFrame | None,
    read: _CohortReader,
    schema: str,
    max_pages: int,
) -> DataFrame:
    """Apply ``read`` to each cohort. Its ``guides`` row is sent once, sorted before its pages."""
    rows = pages.selectExpr("cohort", "page_id", "url", "html", "string(NULL) AS guide")
    if guides is not None:
        guide_rows = guides.selectExpr(
            "cohort", "'' AS html", "to_json(struct(*)) AS guide"
        )
        rows = rows.unionByName(guide_rows, allowMissingColumns=True)
    return (
        spread(rows, "cohort")
        .sortWithinPartitions("cohort", F.isnull("guide"), "page_id", "url", "html")
        .mapInArrow(partial(_read_cohorts, read=read, max_pages=max_pages), schema)
    )


def _read_cohorts(
    batches: Iterable[pa.RecordBatch], read: _CohortReader, max_pages: int
) -> Iterator[pa.RecordBatch]:
    """Process cohorts sequentially, chunking any that duplicate rows push over ``max_pages``."""
    slices = (
        batch[bounds] for batch in batches for bounds in slice_bounds(batch["html"])
    )
    pages = (page for rows in slices for page in rows.to_pylist())
    for _, rows in groupby(pages, itemgetter("cohort")):
        first_row = next(rows)
        guide = json.loads(first_row["guide"] or "{}")
        cohort_pages = rows if guide else chain([first_row], rows)
        while chunk := list(islice(cohort_pages, max_pages)):
            yield read(guide, chunk)


def _build_outline(guide: dict, rows: list[dict]) -> pa.RecordBatch:
    wrapper, _ = induce_wrapper([row["html"] for row in rows])
    outline = json.dumps(wrapper.outline())
    return pa.record_batch({"cohort": [rows[0]["cohort"]], "outline": [outline]})


def _sightings(guide: dict, rows: list[dict]) -> pa.RecordBatch:
    """Return distinct (cohort, slot, text, article) rows. A null text denotes the slot itself."""
    wrapper, pages = induce_wrapper([row["html"] for row in rows])
    keys, seen = _slot_keys(wrapper, guide), {}
    for title, page in pages:
        article_hash = _hash_text(json.dumps(article_key(title, page)))
        for node in page.walk():
            if (slot := wrapper.slot_of(node)).texts:
                for text_hash in (None, *map(_hash_text, node.texts)):
                    seen[rows[0]["cohort"], keys[slot], text_hash, article_hash] = None
    return pa.record_batch(
        list(zip(*seen)) or [[]] * len(_OBSERVATIONS_SCHEMA),
        schema=_OBSERVATIONS_SCHEMA,
    )


def _extract_cohort_texts(guide: dict, rows: list[dict]) -> pa.RecordBatch:
    wrapper, pages = induce_wrapper([row["html"] for row in rows])
    if guide:
        stats_by_slot = {stats["slot"]: stats for stats in guide["tallies"]}
        for slot, key in _slot_keys(wrapper, guide).items():
            stats = stats_by_slot[key]
            majority_counts = dict(stats.get("usual", ()))
            texts = Counter(
                {
                    text: majority_counts.get(_hash_text(text), 0)
                    for text in slot.texts
                    if majority_counts
                }
            )
            slot.site_tally = SlotStats(
                stats["pages"], stats["shown"], stats["recurring"], texts
            )
    results = [
        {**row, "text": wrapper.main_text(page)} for row, (_, page) in zip(rows, pages)
    ]
    return pa.RecordBatch.from_pylist(results, _RESULT_SCHEMA)


def _slot_keys(wrapper: Wrapper, guide: dict) -> dict[Slot, int]:
    """Map each slot that contains text to the hash of its host and path."""
    paths = wrapper.paths(json.loads(guide["outline"]))
    return {
        slot: _hash_text(f"{guide['host']} {path}")
        for slot, path in paths.items()
        if slot.texts
    }


def _hash_text(text: str) -> int:
    return int.from_bytes(
        blake2b(text.encode(), digest_size=8).digest(), "big", signed=True
    )
