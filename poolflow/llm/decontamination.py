"""Detect documents that contain exact or fuzzy matches of benchmark test items.

Items are indexed in blocks of bounded size. Each block is broadcast for one scan of the corpus and
only the matches are written, so a larger benchmark needs more scans but no more memory.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from poolflow.errors import InvalidInputError
from poolflow.llm.documents import Annotated, doc_key, text_or_empty
from poolflow.llm.edit_search import ItemIndex, VerbatimIndex, normalise
from poolflow.llm.lookup import Lookup
from poolflow.llm.workers import apply_text_udf
from poolflow.sources.scratch import materialize, materialize_with_metrics
from poolflow.sources.tables import create_empty_df

log = logging.getLogger(__name__)

BLOCK_CHARS = 1_000_000
LEAK_FIELDS = "item_id: bigint, edits: int, item_chars: int"


@dataclass(frozen=True)
class MatchTolerance:
    """Fuzzy match tolerance: up to `error_percent` edits per 100 normalized characters of an item.

    Items too short to allow any edits must match exactly on word boundaries.
    """

    error_percent: int = 10

    def __post_init__(self) -> None:
        if not 0 <= self.error_percent < 100:
            raise InvalidInputError(f"need 0 to 99 percent: {self}")


class CommonItemThreshold(NamedTuple):
    """Thresholds for treating an item as common text, such as the answer "A.", rather than a leak.

    An item is common if it has fewer than `chars` normalized characters and its document frequency
    exceeds both `percent` percent of the corpus and the absolute count `documents`.
    """

    chars: int = 20
    percent: float = 1.0
    documents: int = 10


def _iter_item_blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[Row]]:
    deduplicated = benchmark.select("item_id", text_or_empty().alias("text")).distinct()
    items, metrics = materialize_with_metrics(
        deduplicated, chars=F.sum(length("text") + 1)
    )
    num_blocks = math.ceil((metrics["chars"] or 0) / block_chars)
    for block_id in range(num_blocks):
        yield items.filter(
            pmod(xxhash64("item_id", "text"), num_blocks) == block_id
        ).collect()


def _indexes(
    rows: list[Row], rule: MatchTolerance
) -> Iterator[tuple[tuple, ItemIndex | VerbatimIndex]]:
    """Yield (item IDs, index) for a block's fuzzy-match items, then for its exact-match items."""
    items = [(row.item_id, text) for row in rows if (text := normalise(row.text))]
    if fuzzy_items := [
        item for item in items if len(item[1]) * rule.error_percent >= 100
    ]:
        item_ids, texts = zip(*fuzzy_items, strict=True)
        yield item_ids, ItemIndex(texts, rule.error_percent)
    if exact_items := [
        item for item in items if len(item[1]) * rule.error_percent < 100
    ]:
        item_ids, texts = zip(*exact_items, strict=True)
        yield item_ids, VerbatimIndex(texts)


def _search_block(texts: pa.Array, block: Broadcast) -> list[list[tuple]]:
    normalized = [normalise(text) for text in texts.to_pylist()]
    leaks = [[] for _ in normalized]
    for item_ids, index in block.value:
        for doc_leaks, hits in zip(leaks, index.search(normalized), strict=True):
            doc_leaks.extend(
                (item_ids[i], edits, len(index.items[i])) for i, edits in hits.items()
            )
    return leaks


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: MatchTolerance, block_chars: int
) -> DataFrame:
    spark = docs.sparkSession
    leak_dfs = [
        create_empty_df(
            spark, f"doc_key: struct<id: bigint, hash: bigint>, {LEAK_FIELDS}"
        )
    ]
    for rows in _iter_item_blocks(benchmark, block_chars):
        if indexes := list(_indexes(rows, rule)):
            block = spark.sparkContext.broadcast(indexes)
            leaks = apply_text_udf(
                spark,
                partial(_search_block, block=block),
                f"array<struct<{LEAK_FIELDS}>>",
            )
            leak_dfs.append(materialize(docs.select(doc_key(), inline(leaks))))
            block.unpersist()
    return reduce(DataFrame.union, leak_dfs)


def _group_leaks_by_document(leaks: DataFrame) -> DataFrame:
    doc_leaks = sort_array(collect_set(struct("item_id", "edits", "item_chars")))
    return leaks.groupBy("doc_key").agg(doc_leaks.alias("leaks"))


def _annotate_leaks(docs: DataFrame, leaks: DataFrame) -> Annotated:
    return Annotated.by_lookup(
        docs, Lookup.write(_group_leaks_by_document(leaks), 96 + 40 * size("leaks"))
    )


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchTolerance = MatchTolerance(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return each row's `doc_id`, a `contaminated` flag and its `leaks`.

    `benchmark` has an integer `item_id` and a `text`. Matching ignores case, whitespace and ASCII
    punctuation. Each leak has the item's ID, its minimum edit distance to any substring of the text
    (`edits`) and its length (`item_chars`). All matching items are listed in ID order, so no
    tie-breaking is needed. Null and empty texts are never contaminated, and an empty benchmark
    matches nothing. Items without words are ignored and duplicate items count once. Every input row
    is reported, including duplicates and rows with a null ID.
    """
    annotated = _annotate_leaks(
        docs.select("doc_id", "text"), _find_leaks(docs, benchmark, rule, block_chars)
    )
    return annotated.rows.select(
        "doc_id",
        annotated["leaks"].isNotNull().alias("contaminated"),
        coalesce(annotated["leaks"], array()).alias("leaks"),
    )


def count_item_hits(report: DataFrame) -> DataFrame:
    """Count the matching `documents` for each `item_id` and `item_chars` in a report."""
    leaks = report.select(inline("leaks"))
    return leaks.groupBy("item_id", "item_chars").agg(count("*").alias("documents"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchTolerance = MatchTolerance(),
    block_chars: int = BLOCK_CHARS,
    spared: CommonItemThreshold | None = CommonItemThreshold(),
) -> DataFrame:
    """Drop the rows that `contamination_report` flags, ignoring common items defined by `spared`.

    The number of ignored items is logged as a warning. If `spared` is None, any match drops a row.
    """
    leaks = _find_leaks(docs, benchmark, rule, block_chars)
    if spared is not None:
        doc_threshold = max(spared.documents, docs.count() * spared.percent / 100)
        short_items = count_item_hits(
            _group_leaks_by_document(leaks.filter(col("item_chars") < spared.chars))
        )
        item = struct("item_id", "item_chars").alias("item")
        common_items = Lookup.write(
            short_items.filter(col("documents") > doc_threshold).select(item)
        )
        if common_items.row_count:
            log.warning(
                "%d items are ordinary language and drop nothing",
                common_items.row_count,
            )
            leaks = common_items.join(leaks.select("*", item), "item", "left_anti")
    annotated = _annotate_leaks(docs, leaks)
    return annotated.keep(annotated["leaks"].isNull())
