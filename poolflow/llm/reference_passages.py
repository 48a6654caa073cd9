"""Index the passages that may contain a repeated word window, in groups of bounded size.

A window's anchor is the minimum hash of its n-grams, where n is half the window length (winnowing;
Schleimer, Wilkerson and Aiken, 2003). Identical windows have the same anchor, and adjacent windows
usually share one, so only about one row per ten words is counted. A window whose anchor occurs once
is unique.

Every other window belongs to exactly one passage, and all passages containing a given window are in
the same group. Each group can therefore be processed independently.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    floor,
    inline,
    inline_outer,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from poolflow.llm.documents import WHITESPACE_CHARS, doc_key, text_or_empty
from poolflow.llm.lookup import Lookup
from poolflow.llm.words import Words, hash_ngrams
from poolflow.llm.workers import build_list_array, apply_text_udf, build_struct_array
from poolflow.operators.joins import skew_aware_join
from poolflow.sources.scratch import materialize

# A low-frequency anchor is assigned to the group of one region containing it. Adjacent anchors are
# assigned likewise, so duplicated text stays in long passages. A frequent anchor gets its own group.
REGION_WORDS = 512
LOW_REUSE_THRESHOLD = 64

PASSAGE_COLUMNS = ("group", "digest", "words", "text")
ANCHOR_RUNS_SCHEMA = (
    "array<struct<start: int, windows: int, anchor: bigint, recurs: boolean>>"
)


class ReferenceIndex(NamedTuple):
    """Deduplicated passages and their occurrences in the corpus.

    `places` has one row per occurrence: `doc_key`, the `start` word offset, `group` and `digest`.
    `passages` has `group`, `digest`, `text`, the word count `words` and the occurrence count `uses`.
    A split passage is replaced by its repeated windows, and `splits` maps each window's `digest` to
    its parent passage (`whole`) and its offset in that passage (`shift`).
    """

    places: DataFrame
    passages: DataFrame
    splits: DataFrame | None = None

    def in_whole_passages(self, matched_df: DataFrame) -> DataFrame:
        """Map `spans` matched in split windows back to the parent passages referenced by `places`."""
        if self.splits is None:
            return matched_df
        is_window = col("group") == col("digest")
        window_spans_df = matched_df.filter(is_window).select("digest", inline("spans"))
        shifted_span = struct(
            *((col("shift") + col(bound)).alias(bound) for bound in ("start", "stop"))
        )
        by_parent = skew_aware_join(self.splits, window_spans_df, ["digest"]).groupBy(
            "whole"
        )
        parent_spans_df = by_parent.agg(
            collect_list(shifted_span).alias("spans")
        ).select("whole.*", "spans")
        return matched_df.filter(~is_window).unionByName(parent_spans_df)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_anchor_runs(texts: pa.Array, window: int) -> pa.Array:
    """Find each text's runs of windows sharing an anchor, flagging runs in which the anchor recurs."""
    words = Words.split(texts)
    ngram_size = (window + 1) // 2
    ngrams_per_window = window - ngram_size + 1
    ngram_hashes = hash_ngrams(words.hashes(), ngram_size)
    starts = np.flatnonzero(
        np.arange(len(words.ids)) + window <= words.offsets[words.owners + 1]
    )
    anchors = _sliding_minimum(ngram_hashes, ngrams_per_window)[starts]
    text_indices = words.owners[starts]

    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = (anchors[1:] != anchors[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    run_starts = np.flatnonzero(is_run_start)
    run_lengths = np.diff(run_starts, append=len(starts))
    starts = starts[run_starts]
    text_indices = text_indices[run_starts]

    def locate_anchors(window_starts: np.ndarray) -> np.ndarray:
        return window_starts + ngram_hashes[
            window_starts[:, None] + np.arange(ngrams_per_window)
        ].argmin(axis=1)

    runs = build_struct_array(
        start=starts - words.offsets[text_indices],
        windows=run_lengths,
        anchor=anchors[run_starts].view(np.int64),
        recurs=locate_anchors(starts) != locate_anchors(starts + run_lengths - 1),
    )
    return build_list_array(text_indices, len(texts), runs)


def _find_shared_ranges(docs: DataFrame, window: int) -> Lookup:
    """Find each document's maximal `ranges` of windows whose anchors repeat and share a group."""
    anchor_runs = apply_text_udf(
        docs.sparkSession, partial(_find_anchor_runs, window=window), ANCHOR_RUNS_SCHEMA
    )
    doc_runs_df = docs.select(doc_key(), anchor_runs.alias("runs"))
    runs_df = materialize(
        doc_runs_df.select("doc_key", inline_outer("runs")).dropna(subset="anchor")
    )

    frequency = F.sum(1 + col("recurs").cast("int"))
    region_key = F.min(xxhash64("doc_key", floor(col("start") / REGION_WORDS)))
    group_key = when(frequency <= LOW_REUSE_THRESHOLD, region_key).otherwise(
        col("anchor")
    )
    anchors_df = runs_df.groupBy("anchor").agg(
        frequency.alias("uses"), group_key.alias("group")
    )
    shared_runs_df = skew_aware_join(runs_df, anchors_df.filter("uses > 1"), ["anchor"])

    # Gaps and islands: contiguous runs have the same cumulative count of skipped windows.
    window_spec = Window.partitionBy("doc_key", "group").orderBy("start")
    skipped_windows = col("start") + col("windows") - F.sum("windows").over(window_spec)
    word_count = (F.sum("windows") + window - 1).cast("int")
    ranges_df = (
        shared_runs_df.repartition("doc_key")
        .withColumn("skipped", skipped_windows)
        .groupBy("doc_key", "group", "skipped")
        .agg(F.min("start").alias("start"), word_count.alias("words"))
        .groupBy("doc_key")
        .agg(collect_list(struct("group", "start", "words")).alias("ranges"))
    )
    return Lookup.write(ranges_df, 80 + 40 * size("ranges"))


def _extract_passage(start: Column, word_count: Column) -> Column:
    return concat_ws(" ", F.slice("all_words", start + 1, word_count))


def _read_passages(docs: DataFrame, ranges: Lookup) -> DataFrame:
    all_words = regexp_extract_all(text_or_empty(), lit(f"[^{WHITESPACE_CHARS}]+"), 0)
    return (
        ranges.join(docs.select(doc_key(), "text"), "doc_key")
        .select("doc_key", all_words.alias("all_words"), "ranges")
        .select("doc_key", "all_words", inline("ranges"))
        .withColumn("text", _extract_passage(col("start"), col("words")))
        .withColumn("digest", xxhash64("text"))
        .drop("all_words")
    )


def _split_into_windows(
    passages_df: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct repeated windows, as passages grouped by their own hash, and all `splits`."""
    tokenized_df = passages_df.withColumns(
        {"all_words": split("text", " "), "whole": struct("group", "digest")}
    )
    offsets = sequence(lit(0), col("words") - window)
    window_text = _extract_passage(col("shift"), lit(window))
    splits_df = tokenized_df.withColumn("shift", explode(offsets)).withColumn(
        "digest", xxhash64(window_text)
    )

    first_occurrence = F.min(struct("whole", "shift")).alias("first")
    counts_df = (
        splits_df.groupBy("digest")
        .agg(F.sum("uses").alias("uses"), first_occurrence)
        .filter("uses > 1")
    )
    windows_to_extract = collect_list(struct("first.shift", "digest", "uses")).alias(
        "wanted"
    )
    repeated_df = (
        tokenized_df.join(
            counts_df.groupBy("first.whole").agg(windows_to_extract), "whole"
        )
        .select("all_words", inline("wanted"))
        .withColumns(
            {"group": col("digest"), "words": lit(window), "text": window_text}
        )
    )
    return repeated_df.select(passages_df.columns), splits_df.select(
        "digest", "whole", "shift"
    )


def build_reference_index(
    docs: DataFrame, window: int, max_group_words: int
) -> ReferenceIndex:
    """Build the reference index, with at most `max_group_words` words of distinct passages per group.

    A group can exceed the limit when boilerplate appears in many different contexts or a text has
    many near duplicates. Its distinct passages are then split into single windows, which are counted
    by hash. Each repeated window is extracted once, and `places` is left unchanged.
    """
    occurrences_df = materialize(
        _read_passages(docs, _find_shared_ranges(docs, window))
    )
    locations_df = occurrences_df.select("doc_key", "start", "group", "digest")
    passages_df = materialize(
        occurrences_df.groupBy(*PASSAGE_COLUMNS).agg(count("*").alias("uses"))
    )
    group_sizes_df = passages_df.groupBy("group").agg(F.sum("words").alias("size"))
    oversized_groups = Lookup.write(
        group_sizes_df.filter(col("size") > max_group_words).select("group")
    )
    if not oversized_groups.row_count:
        return ReferenceIndex(locations_df, passages_df)

    windows_df, splits_df = _split_into_windows(
        oversized_groups.join(passages_df, "group", "left_semi"), window
    )
    unsplit_df = oversized_groups.join(passages_df, "group", "left_anti")
    return ReferenceIndex(
        locations_df, materialize(unsplit_df.unionByName(windows_df)), splits_df
    )
