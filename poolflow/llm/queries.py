"""Predefined queries, each applying one operator to the `documents` table of a data directory.

Text and token ids are returned as digests so that runs can be compared. The `_SQL` constants are
DuckDB reference implementations, which the tests check against the Spark results.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    greatest,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
    when,
)

from poolflow.llm.chat_digests import compute_conversation_digests
from poolflow.llm.chat_format import format_chats
from poolflow.llm.collocations import mine_collocations
from poolflow.llm.decontamination import contamination_report
from poolflow.llm.documents import WHITESPACE_CHARS, read_table, text_or_empty
from poolflow.llm.duplicate_lines import duplicate_line_report
from poolflow.llm.exact_duplicates import exact_duplicate_groups, normalised_text
from poolflow.llm.language_id import fit_language_model, identify_languages
from poolflow.llm.licenses import (
    LicenseTemplate,
    scan_licenses,
    load_standard_templates,
)
from poolflow.llm.merkle import build_manifest, proof_siblings
from poolflow.llm.minhash import MinHashConfig
from poolflow.llm.near_duplicates import find_near_duplicate_groups
from poolflow.llm.packing import SequenceLimits, pack_examples
from poolflow.llm.repeated_spans import remove_repeated_spans
from poolflow.llm.sharding import write_shards
from poolflow.llm.tokenizing import read_tokenizer
from poolflow.llm.toxicity import fit_severity_model, score_severity
from poolflow.sources.scratch import new_run_folder

NEAR_DUPLICATE_RULE = MinHashConfig(shingle_words=3, percent=85)
MIN_REPEAT_WORDS = 35
NUM_SHARDS = 24
TOP_PHRASES = 2000

TOKENIZER, END_ID = "byte_bpe_50k.json", 0
SEQUENCE_LIMITS = SequenceLimits(tokens=1024, segments=256, loss_tokens=1024)
MAX_PADDING = 8

LICENSE_TEMPLATES = (
    LicenseTemplate("mit", "mention", "MIT License"),
    LicenseTemplate("apache", "mention", "Apache License"),
    LicenseTemplate("gpl", "mention", "General Public License"),
)
# Confidence that a license applies to the document, by match kind.
LICENSE_EVIDENCE_WEIGHTS = {"mention": 0.4, "notice": 0.8, "text": 1.0}


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity over 3-word shingles."""
    return find_near_duplicate_groups(
        _read_documents(spark, data_dir), NEAR_DUPLICATE_RULE
    )


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE texts AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+') AS words
  FROM documents
), shingles AS (
  SELECT DISTINCT doc_id, unnest(
    [array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]
  ) AS shingle
  FROM texts WHERE len(words) > 0
), sizes AS (
  SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), shared AS (
  SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
  FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
  SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
  WHERE 100 * common >= 85 * (a.n + b.n - common)
), reached AS (
  SELECT doc_id, doc_id AS other FROM documents
  UNION SELECT doc_id, links.other FROM reached JOIN links ON one = reached.other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack plain documents into 1024-token sequences, with no tokens masked from the loss."""
    return pack_examples(
        docs,
        read_tokenizer(TOKENIZER),
        END_ID,
        SEQUENCE_LIMITS,
        max_padding=MAX_PADDING,
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each packed piece with its sequence position and a checksum of its token ids."""
    return pack_documents(_read_documents(spark, data_dir)).select(
        *("doc_id", "start", "length", crc32("token_ids").alias("ids_crc32")),
        *("doc_tokens", "sequence_id", "offset", "loss_tokens"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the `benchmark` items found in each document, allowing up to 10% edit distance."""
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return contamination_report(_read_documents(spark, data_dir), benchmark_df)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` third from training."""
    docs = _read_documents(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), *predictions_df.columns[1:]
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 24 shuffled shards balanced by row count, and list the written rows."""
    written_df = write_shards(
        _read_documents(spark, data_dir), new_run_folder(spark, "shards"), NUM_SHARDS
    )
    return written_df.select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 8).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line."""
    return duplicate_line_report(_read_documents(spark, data_dir))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of 35 or more words, returning word counts and a digest of the rest."""
    normalized_text = trim(regexp_replace("text", f"[{WHITESPACE_CHARS}]+", " "))
    return remove_repeated_spans(
        _read_documents(spark, data_dir), MIN_REPEAT_WORDS
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_SPANS_SQL = r"""
WITH texts AS (
  SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), places AS (
  SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, unnest([
    CASE WHEN i + 35 <= len(words) THEN array_to_string(words[i + 1:i + 35], ' ') END
    FOR i IN range(len(words))]) AS span
  FROM texts
), counted AS (
  SELECT *, count(span) OVER (PARTITION BY span) > 1 AS repeats FROM places
), judged AS (
  SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
  FROM counted
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
  sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""


def _format_labels(matches: Column) -> Column:
    return array_join(sort_array(array_distinct(matches["label"])), ",")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for common license mentions, notices and full license texts.

    The base columns cover name mentions only. `labels` also includes matches of the standard
    templates, and `score` is the highest evidence weight across all matches.
    """
    scanned_df = scan_licenses(
        _read_documents(spark, data_dir),
        [*LICENSE_TEMPLATES, *load_standard_templates()],
    )
    matches = col("matches")
    mentions = F.filter(matches, lambda match: match["kind"] == "mention")
    evidence_scores = [
        when(array_contains(matches["kind"], kind), weight)
        for kind, weight in LICENSE_EVIDENCE_WEIGHTS.items()
    ]
    return scanned_df.select(
        "doc_id",
        "n_words",
        size(mentions).cast("long").alias("n_base"),
        array_min(mentions["start"]).alias("first_word"),
        array_max(mentions["start"]).alias("last_word"),
        _format_labels(mentions).alias("base_labels"),
        _format_labels(matches).alias("labels"),
        greatest(lit(0.0), *evidence_scores).alias("score"),
    )


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected severity with a model trained on `labels.toxic`."""
    docs = _read_documents(spark, data_dir)
    labels_df = read_table(spark, data_dir, "labels").select(
        "doc_id", col("toxic").alias("grade")
    )
    return score_severity(docs, fit_severity_model(docs, labels_df))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace, and mark the one to keep."""
    groups_df = exact_duplicate_groups(_read_documents(spark, data_dir))
    return groups_df.withColumn("text_sha256", sha2(normalised_text(), 256)).drop(
        "text"
    )


EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH texts AS (
  SELECT doc_id, length(coalesce(text, '')) AS code_points,
    sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id,
  first(doc_id) OVER (PARTITION BY text_sha256 ORDER BY code_points DESC, doc_id) AS keep_id,
  count(*) OVER (PARTITION BY text_sha256) AS group_size, doc_id = keep_id AS kept, text_sha256
FROM texts
"""


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2000 bigram and trigram collocations per language, ranked by cohesion."""
    return mine_collocations(_read_documents(spark, data_dir), TOP_PHRASES)


COLLOCATIONS_SQL = r"""
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[.,;:!?\x0A-\x0D]')) AS piece
  FROM documents
), spans AS (
  SELECT lang, size, unnest(
    [array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]
  ) AS phrase
  FROM (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces),
       range(1, 4) sizes(size)
), counts AS (
  SELECT lang, size, phrase, count(*) AS f FROM spans GROUP BY ALL
), candidates AS (
  SELECT *, string_split(phrase, ' ') AS words FROM counts WHERE size > 1 AND f >= 10
), insides AS (
  SELECT lang, f, array_to_string(unnest([words[1:2], words[2:3]]), ' ') AS phrase
  FROM candidates WHERE size = 3
), scored AS (
  SELECT c.lang, c.phrase, c.f AS a, one.f AS l, other.f AS r,
    (1000000::HUGEINT * c.f * c.f // (one.f::HUGEINT * other.f))::BIGINT AS score
  FROM (SELECT *, unnest(range(1, size)) AS k FROM candidates) c
  JOIN counts one ON one.lang = c.lang AND one.phrase = array_to_string(words[:k], ' ')
  JOIN counts other ON other.lang = c.lang AND other.phrase = array_to_string(words[k + 1:], ' ')
  ANTI JOIN insides i ON i.lang = c.lang AND i.phrase = c.phrase AND 100 * i.f >= 50 * c.f
  QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
  phrase, a, l, r, n, score
FROM scored
JOIN (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY 1) USING (lang)
QUALIFY rank <= 2000
"""


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations for instruction tuning and compute digests from the formatted output."""
    return compute_conversation_digests(format_chats(turns))


def compute_manifest_digests(
    docs: DataFrame, copies: Mapping[str, str] | None = None
) -> DataFrame:
    """Build the documents' Merkle manifest by language, replacing each proof with its digest."""
    return build_manifest(docs, copies=copies).select(
        *("doc_id", "leaf", "subroot", "root"),
        sha2(proof_siblings(col("proof")), 256).alias("proof_sha256"),
        *("folded_root", "verified"),
    )
