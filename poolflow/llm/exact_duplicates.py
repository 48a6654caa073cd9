"""Exact deduplication by progressive refinement, using only built-in Spark functions.

Documents are grouped by length, and those that share a length are grouped by prefix hash. Only the
remaining candidates are re-read by id to hash their full content. Each step uses map-side
aggregation and shuffles only a few numbers per document, so duplicate groups may be of any size.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    nvl2,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from poolflow.llm.documents import (
    MAX_ID,
    WHITESPACE_CHARS,
    Annotated,
    doc_key,
    text_or_empty,
)
from poolflow.llm.lookup import Lookup
from poolflow.operators.joins import skew_aware_join, get_unused_column_name
from poolflow.sources.scratch import materialize

PREFIX_CHARS = 256


def normalised_text() -> Column:
    """Return the text with all ASCII whitespace removed. Documents are compared on this value."""
    return regexp_replace(text_or_empty(), f"[{WHITESPACE_CHARS}]+", "")


def _deduplicate_with_key(docs: DataFrame, key_col: str) -> DataFrame:
    """Deduplicate on `doc_id` and `text`, and add a `key_col` that sorts by id, nulls last.

    A unique id is enough to identify its document, so only the texts of repeated ids are hashed.
    """
    sort_id = coalesce(col("doc_id").cast("long"), lit(MAX_ID))
    keyed = docs.withColumn(
        key_col, struct(sort_id.alias("id"), xxhash64("doc_id").alias("hash"))
    )
    duplicate_keys = _find_duplicate_keys(keyed, key_col, row_bytes=32)
    if not duplicate_keys.row_count:
        return keyed
    deduped = duplicate_keys.join(keyed, key_col, "left_semi").dropDuplicates(
        ["doc_id", "text"]
    )
    return duplicate_keys.join(keyed, key_col, "left_anti").unionByName(
        deduped.withColumn(key_col, doc_key())
    )


def _find_duplicate_keys(df: DataFrame, key_col: str, row_bytes: int) -> Lookup:
    return Lookup.write(
        df.groupBy(key_col).count().filter("count > 1").select(key_col), row_bytes
    )


def _filter_duplicate_keys(df: DataFrame, key_col: str) -> DataFrame:
    return _find_duplicate_keys(df, key_col, row_bytes=8).join(df, key_col, "left_semi")


def _find_duplicates(docs: DataFrame, prefix_chars: int) -> Lookup:
    """Return each `doc_key` that has a duplicate, with its group's retained id and size."""
    length = octet_length("content")
    prefix = substring("content", 1, prefix_chars)
    fingerprints = materialize(
        docs.select("doc_key", normalised_text().alias("content")).select(
            "doc_key",
            length.alias("length"),
            xxhash64(length, prefix).alias("prefix_hash"),
        )
    )
    candidates = _filter_duplicate_keys(
        _filter_duplicate_keys(fingerprints, "length"), "prefix_hash"
    )

    candidate_keys = Lookup.write(candidates.select("doc_key"), row_bytes=64)
    candidate_docs = candidate_keys.join(docs, "doc_key", "left_semi")
    rank = struct((-F.length(text_or_empty())).alias("shortness"), "doc_key", "doc_id")
    hashed = materialize(
        candidate_docs.select(
            unhex(sha2(normalised_text(), 256)).alias("digest"), rank.alias("rank")
        )
    )

    groups = hashed.groupBy("digest").agg(
        F.min("rank").alias("best"), count("*").alias("size")
    )
    duplicates = skew_aware_join(hashed, groups.filter("size > 1"), ["digest"]).select(
        "rank.doc_key",
        col("best.doc_id").alias("keep_id"),
        col("size").alias("group_size"),
        (col("rank.doc_key") == col("best.doc_key")).alias("kept"),
    )
    return Lookup.write(duplicates, row_bytes=96)


def _annotate_duplicate_groups(docs: DataFrame, prefix_chars: int) -> Annotated:
    """Annotate each distinct document with its `_find_duplicates` row, or null if it is unique."""
    key_col = get_unused_column_name(docs)
    keyed = _deduplicate_with_key(docs, key_col)
    duplicates = _find_duplicates(
        keyed.select(col(key_col).alias("doc_key"), "doc_id", "text"), prefix_chars
    )
    annotation_col = get_unused_column_name(keyed)
    packed = duplicates.rows.select(
        col("doc_key").alias(key_col), struct("*").alias(annotation_col)
    )
    return Annotated(
        replace(duplicates, rows=packed).join(keyed, key_col, "left").drop(key_col),
        annotation_col,
    )


def exact_duplicate_groups(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return each `doc_id` and `text` with its group's `keep_id`, `group_size` and a `kept` flag.

    Texts are duplicates if they differ only in ASCII whitespace, so null, empty and blank texts
    form one group. The document with the most code points is kept. Ties are broken by smallest id,
    nulls last, and then by smallest hash for texts with the same id. Rows with the same id and text
    count as one document. Texts may be of any length, and empty input gives empty output.
    `prefix_chars` only affects how many documents are hashed in full, never the result.
    """
    annotated = _annotate_duplicate_groups(docs.select("doc_id", "text"), prefix_chars)
    return annotated.rows.select(
        "doc_id",
        "text",
        nvl2(annotated["doc_key"], annotated["keep_id"], "doc_id").alias("keep_id"),
        coalesce(annotated["group_size"], lit(1)).alias("group_size"),
        coalesce(annotated["kept"], lit(True)).alias("kept"),
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return the documents that `exact_duplicate_groups` marks as kept."""
    annotated = _annotate_duplicate_groups(docs, prefix_chars)
    return annotated.keep(coalesce(annotated["kept"], lit(True)))
