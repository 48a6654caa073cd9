"""Remove long repeated word spans from a corpus using sharded suffix automata.

The reference is the corpus itself, excluding text known to be unique. It is partitioned into shards
of bounded size, and executors build a suffix automaton for each shard.

Automata for the most reused passages are broadcast, up to a size limit, and every document is
streamed through them to compute matching statistics. This avoids a join for boilerplate shared by
billions of documents. The reference grows with the corpus, so the remaining shards are not
broadcast. Their candidate passages are instead matched in the task that builds the automaton.
"""

import logging
import math
import pickle
import re
from functools import partial
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    inline,
    log2,
    pmod,
    struct,
    xxhash64,
)

from poolflow.errors import InvalidInputError
from poolflow.llm.documents import WHITESPACE_CHARS, Annotated, deduplicate_documents
from poolflow.llm.lookup import Lookup
from poolflow.llm.reference_passages import ReferenceIndex, build_reference_index
from poolflow.llm.suffix_automaton import SuffixAutomaton
from poolflow.llm.words import Words
from poolflow.llm.workers import build_list_array, apply_text_udf, build_struct_array
from poolflow.operators.joins import skew_aware_join
from poolflow.sources.scratch import materialize

log = logging.getLogger(__name__)

SHARD_WORDS = 100_000
BROADCAST_WORDS = 750_000
REUSE_LEVELS_PER_DOUBLING = 8

PADDED_WORD_PATTERN = re.compile(
    f"[{WHITESPACE_CHARS}]*[^{WHITESPACE_CHARS}]+[{WHITESPACE_CHARS}]*"
)
SPANS_SCHEMA = "array<struct<start: int, stop: int>>"
RESULT_SCHEMA = f"struct<text: string, n_words: bigint, n_removed: bigint, removed_spans: {SPANS_SCHEMA}>"


class PassageGroups(NamedTuple):
    """A set of complete reference passage groups and their total word count."""

    rows: DataFrame
    words: int

    def in_shards(self, shard_words: int) -> GroupedData:
        """Group the rows into hash shards of roughly `shard_words` words each."""
        shard_id = pmod(xxhash64("group"), max(math.ceil(self.words / shard_words), 1))
        return self.rows.withColumn("shard", shard_id).groupBy("shard")


def _split_by_reuse(
    passages_df: DataFrame, max_words: int
) -> tuple[PassageGroups, PassageGroups]:
    """Split passages into the most reused groups, up to `max_words` in total, and the rest."""
    mean_reuse = F.sum(col("words") * col("uses")) / F.sum("words")
    level = floor(log2(mean_reuse) * REUSE_LEVELS_PER_DOUBLING).alias("level")
    groups_df = passages_df.groupBy("group").agg(level, F.sum("words").alias("words"))
    # Safe to collect: log2 of a count is at most 63, so there are only a few hundred levels.
    words_by_level = dict(groups_df.groupBy("level").sum("words").collect())

    selected_levels, selected_words = [], 0
    for level in sorted(words_by_level, reverse=True):
        if selected_words + words_by_level[level] <= max_words:
            selected_levels.append(level)
            selected_words += words_by_level[level]
    hot_groups = Lookup.write(
        groups_df.filter(col("level").isin(selected_levels)).select("group"),
        row_bytes=8,
    )
    return (
        PassageGroups(
            hot_groups.join(passages_df, "group", "left_semi"), selected_words
        ),
        PassageGroups(
            hot_groups.join(passages_df, "group", "left_anti"),
            sum(words_by_level.values()) - selected_words,
        ),
    )


def _build_automaton(shard: pa.Table) -> tuple[SuffixAutomaton, Words]:
    words = Words.split(shard["text"].combine_chunks())
    return SuffixAutomaton.build(words, shard["uses"].to_numpy()), words


def _broadcast_automata(hot_groups: PassageGroups, shard_words: int) -> Broadcast:
    def build_pickled_automaton(shard: pa.Table) -> pa.Table:
        return pa.table({"automaton": [pickle.dumps(_build_automaton(shard)[0])]})

    automata_df = hot_groups.in_shards(shard_words).applyInArrow(
        build_pickled_automaton, "automaton binary"
    )
    automata = [pickle.loads(row.automaton) for row in automata_df.collect()]
    return automata_df.sparkSession.sparkContext.broadcast(automata)


def _build_coverage_mask(
    words: Words, spans: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    starts, stops = map(np.concatenate, zip(*spans, strict=True))
    size = len(words.ids) + 1
    depth = np.cumsum(
        np.bincount(starts, minlength=size) - np.bincount(stops, minlength=size)
    )
    return depth[:-1] > 0


def _collect_spans_by_text(words: Words, is_covered: np.ndarray) -> pa.Array:
    starts, stops = words.runs(is_covered)
    text_indices = words.owners[starts]
    text_offsets = words.offsets[text_indices]
    spans = build_struct_array(
        start=(starts - text_offsets).astype("i4"),
        stop=(stops - text_offsets).astype("i4"),
    )
    return build_list_array(text_indices, words.text_count, spans)


def _match_non_broadcast_shards(
    others: PassageGroups, reference: ReferenceIndex, least: int, shard_words: int
) -> Lookup:
    """Find each document's repeated `spans` in the shards that are not broadcast."""

    def match_shard(shard: pa.Table) -> pa.Table:
        automaton, words = _build_automaton(shard)
        spans = _collect_spans_by_text(
            words, _build_coverage_mask(words, [automaton.repeats(words, least)])
        )
        return shard.select(["group", "digest"]).append_column("spans", spans)

    schema = f"group bigint, digest bigint, spans {SPANS_SCHEMA}"
    matched_df = (
        others.in_shards(shard_words)
        .applyInArrow(match_shard, schema)
        .filter("size(spans) > 0")
    )
    matched_df = reference.in_whole_passages(materialize(matched_df))
    occurrences_df = skew_aware_join(reference.places, matched_df, ["group", "digest"])
    spans_df = occurrences_df.select(
        "doc_key", col("start").alias("origin"), inline("spans")
    )
    doc_span = struct(
        *((col("origin") + col(bound)).alias(bound) for bound in ("start", "stop"))
    )
    doc_spans_df = spans_df.groupBy("doc_key").agg(
        collect_list(doc_span).alias("spans")
    )
    return Lookup.write(doc_spans_df, 96 + 32 * F.size("spans"))


def _remove_spans(
    texts: pa.Array, known: pa.Array, automata: Broadcast, least: int
) -> pa.Array:
    """Remove the spans matched by the broadcast automata, along with the precomputed `known` spans."""
    words = Words.split(texts)
    text_offsets = np.repeat(
        words.offsets[:-1], known.value_lengths().fill_null(0).to_numpy()
    )
    known_spans = tuple(
        text_offsets + bounds.to_numpy() for bounds in known.flatten().flatten()
    )
    matched_spans = [automaton.repeats(words, least) for automaton in automata.value]
    is_removed = _build_coverage_mask(words, [known_spans, *matched_spans])

    removed_counts = np.bincount(words.owners[is_removed], minlength=len(texts))
    cleaned_texts = texts.to_pylist()
    for i in np.flatnonzero(removed_counts):
        keep_mask = ~is_removed[words.offsets[i] : words.offsets[i + 1]]
        cleaned_texts[i] = "".join(
            compress(PADDED_WORD_PATTERN.findall(cleaned_texts[i]), keep_mask.data)
        )
    return build_struct_array(
        text=cleaned_texts,
        n_words=words.counts,
        n_removed=removed_counts,
        removed_spans=_collect_spans_by_text(words, is_removed),
    )


def remove_repeated_spans(
    docs: DataFrame,
    least_words: int = 50,
    shard_words: int = SHARD_WORDS,
    broadcast_words: int = BROADCAST_WORDS,
) -> DataFrame:
    """Remove repeated spans, returning `doc_id`, `text`, `n_words`, `n_removed` and `removed_spans`.

    Words are split on ASCII whitespace and compared without normalization. A word and its trailing
    whitespace are removed if it is part of `least_words` consecutive words that also occur at any
    other position in the input, including the same document. All occurrences are removed, so no
    tie-breaking is needed. Spans are zero-based, half-open word ranges. Null text is treated as
    empty, and text shorter than the threshold is never changed. Rows are deduplicated on id and
    text; ids may otherwise be null or non-unique. `shard_words` and `broadcast_words` bound memory
    use, at 64 bytes per word, and do not affect the result.
    """
    if least_words < 1:
        raise InvalidInputError("least_words must be positive")
    docs = deduplicate_documents(docs.select("doc_id", "text"))
    reference = build_reference_index(docs, least_words, shard_words)
    hot_groups, cold_groups = _split_by_reuse(reference.passages, broadcast_words)

    log.info(
        "broadcasting %d reference words, matching %d in place",
        hot_groups.words,
        cold_groups.words,
    )
    annotated = Annotated.by_lookup(
        docs,
        _match_non_broadcast_shards(cold_groups, reference, least_words, shard_words),
    )
    remove_fn = partial(
        _remove_spans,
        automata=_broadcast_automata(hot_groups, shard_words),
        least=least_words,
    )
    result = apply_text_udf(
        docs.sparkSession, remove_fn, RESULT_SCHEMA, annotated["spans"]
    )
    return Annotated.by_expression(annotated.rows, result).report()
