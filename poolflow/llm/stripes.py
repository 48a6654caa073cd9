"""Phrase counting with the stripes pattern: each prefix keys a map from next word to count.

Each task builds stripes for a batch of texts, and stripes with the same prefix are then summed
elementwise (Lin and Dyer, "Data-Intensive Text Processing with MapReduce", 2010). The input is
scanned once per prefix length, and each scan's results are used to prune and partition the next:

* A phrase is never more frequent than its subphrases. Prefixes known to be rare are pruned, and
  next words known to form a rare phrase are counted under `OTHER_WORD`, so totals stay exact.
* To limit skew, a frequent prefix's stripe is sliced by next word in proportion to its count.
"""

import string
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    ceil,
    col,
    collect_list,
    concat_ws,
    explode,
    floor,
    greatest,
    lit,
    log2,
    map_filter,
    map_from_entries,
    map_values,
    nullif,
    octet_length,
    struct,
    when,
    xxhash64,
)

from poolflow.llm.words import Words, hash_ngrams
from poolflow.llm.workers import (
    BATCH_BYTES,
    apply_text_udf,
    prepare_workers,
    iter_text_slices,
)
from poolflow.sources.scratch import materialize

OTHER_WORD = ""
STRIPE_KEY = ("lang", "prefix", "slice")
STRIPE_SCHEMA = "lang string, prefix string, slice bigint, next map<string, bigint>"

# These characters split a text into segments. Phrases never span them.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + PHRASE_DELIMITERS,
    string.ascii_lowercase.encode() + b"." * len(PHRASE_DELIMITERS),
)

SLICE_OCCURRENCES = 2**20
# The phrase filter uses one byte per cell. Having too few cells only adds false positives.
CELLS_PER_PHRASE = 16
MAX_CELLS = 2**25
CHUNK_CELLS = 2**16


def _hash_words_with_lang(words: Words, lang_hashes: pa.Array) -> np.ndarray:
    return words.hashes() + lang_hashes.to_numpy().view(np.uint64)[words.owners]


def _hash_phrases_to_cells(
    texts: pa.Array, lang_hashes: pa.Array, size: int, cells: int
) -> np.ndarray:
    word_hashes = _hash_words_with_lang(Words.split(texts), lang_hashes).reshape(
        len(texts), size
    )
    return (hash_ngrams(word_hashes, size)[:, 0] % cells).astype(np.int64)


def _build_filter_chunk(cells: pa.Table) -> pa.Table:
    ranks = np.zeros(CHUNK_CELLS, np.uint8)
    ranks[cells["cell"].to_numpy() % CHUNK_CELLS] = cells["rank"].to_numpy()
    return pa.table({"chunk": cells["chunk"][:1], "ranks": [ranks.tobytes()]})


def _broadcast_phrase_filter(
    frequent_df: DataFrame, size: int, slice_occurrences: int
) -> Broadcast:
    """Broadcast ranks by phrase hash: 0 if no frequent phrase matches, else 1 + log2(slices)."""
    spark = frequent_df.sparkSession
    num_chunks = (
        1 + min(frequent_df.count() * CELLS_PER_PHRASE, MAX_CELLS - 1) // CHUNK_CELLS
    )
    to_cells = partial(
        _hash_phrases_to_cells, size=size, cells=num_chunks * CHUNK_CELLS
    )
    log2_slices = greatest(ceil(log2(F.max("count") / slice_occurrences)), lit(0))
    chunks_df = (
        frequent_df.withColumnRenamed("phrase", "text")
        .select(
            apply_text_udf(spark, to_cells, "bigint", xxhash64("lang")).alias("cell"),
            "count",
        )
        .groupBy("cell")
        .agg((log2_slices + 1).alias("rank"))
        .withColumn("chunk", floor(col("cell") / CHUNK_CELLS))
        .groupBy("chunk")
        .applyInArrow(_build_filter_chunk, "chunk bigint, ranks binary")
    )
    phrase_filter = np.zeros((num_chunks, CHUNK_CELLS), np.uint8)
    for chunk, ranks in chunks_df.collect():
        phrase_filter[chunk] = np.frombuffer(ranks, np.uint8)
    return spark.sparkContext.broadcast(phrase_filter.ravel())


def _build_stripes(
    texts: pa.RecordBatch, size: int, sieve: np.ndarray
) -> pa.RecordBatch:
    """Build the stripes for the `size`-word prefixes in a batch that pass the `sieve` filter."""
    normalized = [
        text.translate(NORMALIZATION_TABLE)
        for text in texts["text"].cast(pa.binary()).to_pylist()
    ]
    segments = pc.split_pattern(
        pa.array(normalized, pa.binary()).view(pa.string()), "."
    )
    words = Words.split(segments.values)
    row_indices = segments.value_parent_indices()
    word_hashes = _hash_words_with_lang(words, texts["lang_hash"].take(row_indices))
    ranks = sieve[hash_ngrams(word_hashes, size) % len(sieve)]

    words_left = words.offsets[words.owners + 1] - np.arange(len(word_hashes))
    starts = np.flatnonzero(words_left >= size)
    starts = starts[ranks[starts] > 0]
    extendable = np.flatnonzero(words_left[starts] > size)
    extendable = extendable[ranks[starts[extendable] + 1] > 0]
    next_ids = np.full(len(starts), len(words.vocabulary))
    next_ids[extendable] = words.ids[starts[extendable] + size]
    next_hashes = np.append(words.vocabulary_hashes.view(np.int64), 0)[next_ids]

    langs = texts["lang"].dictionary_encode()
    prefix_cols = {f"word{i}": words.ids[starts + i] for i in range(size)}
    key_cols = {
        "lang": langs.indices.take(row_indices).take(words.owners[starts]),
        "slice": next_hashes % (1 << (ranks[starts].astype(np.int64) - 1)),
        **prefix_cols,
    }
    occurrences = pa.table({**key_cols, "next": next_ids})
    entries = occurrences.group_by([*key_cols, "next"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    by_key = entries.group_by(list(key_cols), use_threads=False)
    stripes = by_key.aggregate([("next", "list"), ("count_all", "list")])

    vocabulary = pa.concat_arrays([words.vocabulary, pa.array([OTHER_WORD])])
    prefix_words = [
        vocabulary.take(stripes[name].combine_chunks()) for name in prefix_cols
    ]
    next_id_lists, counts = (
        stripes[name].combine_chunks() for name in ("next_list", "count_all_list")
    )
    return pa.record_batch(
        {
            "lang": langs.dictionary.take(stripes["lang"].combine_chunks()),
            "prefix": pc.binary_join_element_wise(
                *prefix_words or [pa.repeat("", len(stripes))], " "
            ),
            "slice": stripes["slice"].combine_chunks(),
            "next": pa.MapArray.from_arrays(
                next_id_lists.offsets,
                vocabulary.take(next_id_lists.values),
                counts.values,
            ),
        }
    )


def _emit_stripes(
    batches: Iterator[pa.RecordBatch], size: int, sieve: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], BATCH_BYTES):
            yield _build_stripes(batch[row_slice], size, sieve.value)
    pa.default_memory_pool().release_unused()


def _merge_stripes(stripes_df: DataFrame, min_count: int) -> DataFrame:
    """Sum each key's stripes elementwise, merging entries below `min_count` into `OTHER_WORD`.

    Stripes are shuffled whole. The subsequent aggregations need no further exchange and can spill.
    """
    total = F.sum("count").alias("count")
    word = when(col("count") >= min_count, col("word")).otherwise(OTHER_WORD)
    return (
        stripes_df.repartition(*STRIPE_KEY)
        .select(*STRIPE_KEY, explode("next").alias("word", "count"))
        .groupBy(*STRIPE_KEY, "word")
        .agg(total)
        .groupBy(*STRIPE_KEY, word.alias("word"))
        .agg(total)
        .groupBy(*STRIPE_KEY)
        .agg(map_from_entries(collect_list(struct("word", "count"))).alias("next"))
    )


def _frequent_entries() -> Column:
    return map_filter("next", lambda word, _: word != OTHER_WORD)


def get_frequent_extensions(stripes_df: DataFrame) -> DataFrame:
    """Return each frequent `phrase` (a prefix plus its next word) with its `lang` and `count`."""
    entries_df = stripes_df.select(
        "*", explode(_frequent_entries()).alias("word", "count")
    )
    phrase = concat_ws(" ", nullif("prefix", lit("")), "word")
    return entries_df.select("lang", phrase.alias("phrase"), "count")


def summarize_prefixes(stripes_df: DataFrame) -> DataFrame:
    """Return the `total` count and top frequent extension count (`best`) per `lang` and `prefix`.

    The total for the empty prefix is the overall word count.
    """
    total = aggregate(map_values("next"), lit(0).cast("bigint"), lambda acc, x: acc + x)
    max_count = array_max(map_values(_frequent_entries()))
    by_prefix = stripes_df.groupBy("lang", "prefix")
    return by_prefix.agg(F.sum(total).alias("total"), F.max(max_count).alias("best"))


def count_stripes(
    texts: DataFrame,
    max_words: int,
    min_count: int,
    slice_occurrences: int = SLICE_OCCURRENCES,
) -> DataFrame:
    """Return merged stripes for all phrases of up to `max_words` seen at least `min_count` times.

    `texts` must have non-null `lang` and `text` columns. Each slice covers at most about
    `slice_occurrences` occurrences of its prefix, which bounds its size without affecting counts.
    """
    prepare_workers(texts.sparkSession)
    texts = texts.select("lang", xxhash64("lang").alias("lang_hash"), "text")
    word_count_bound = F.sum(ceil(octet_length("text") / 2)).alias("count")
    frequent_df = texts.groupBy("lang", lit("").alias("phrase")).agg(word_count_bound)
    level_dfs = []
    for size in range(max_words):
        phrase_filter = _broadcast_phrase_filter(
            materialize(frequent_df), size, slice_occurrences
        )
        stripes_df = texts.mapInArrow(
            partial(_emit_stripes, size=size, sieve=phrase_filter), STRIPE_SCHEMA
        )
        level_dfs.append(materialize(_merge_stripes(stripes_df, min_count)))
        phrase_filter.unpersist()
        frequent_df = get_frequent_extensions(level_dfs[-1])
    return reduce(DataFrame.union, level_dfs)
