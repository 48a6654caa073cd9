"""Test every corpus query on the sample documents and on empty tables."""

import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import product

import duckdb
import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from poolflow.llm import queries
from poolflow.llm.tokenizing import read_tokenizer

SQL_BY_QUERY = {
    queries.minhash_near_dedup: queries.NEAR_DUPLICATE_GROUPS_SQL,
    queries.substring_dedup: queries.REPEATED_SPANS_SQL,
    queries.exact_dedup: queries.EXACT_DUPLICATE_GROUPS_SQL,
    queries.phrase_collocations: queries.COLLOCATIONS_SQL,
}
QUERIES = [
    queries.line_dedup,
    *SQL_BY_QUERY,
    queries.sequence_packing,
    queries.benchmark_decontamination,
    queries.language_id,
    queries.shuffled_shards,
    queries.license_scan,
    queries.toxicity_severity,
]


@pytest.fixture(scope="module")
def result_of(spark, sample_dir, tmp_path_factory):
    """Run all queries concurrently, since each uses only one core on tables this small."""
    empty_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents.parquet", "benchmark.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_table(f"{sample_dir}/{name}").slice(0, 0), empty_dir / name
        )

    def run_query(query, is_empty: bool):
        return query(spark, str(empty_dir) if is_empty else sample_dir).toArrow()

    with ThreadPoolExecutor(5) as executor:
        futures = {
            case: executor.submit(run_query, *case)
            for case in product(QUERIES, (False, True))
        }
        yield lambda query, is_empty=False: futures[query, is_empty].result()


@pytest.fixture(scope="module")
def docs(sample_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{sample_dir}/documents.parquet")


@pytest.fixture
def per_document(result_of, docs):
    def join_result_to_docs(query) -> pd.DataFrame:
        result_pdf = result_of(query).to_pandas()
        assert sorted(result_pdf.doc_id) == sorted(docs.doc_id)
        return docs.merge(result_pdf, on="doc_id", suffixes=("", "_left"))

    return join_result_to_docs


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows_with_same_columns(result_of, query):
    empty_result = result_of(query, is_empty=True)
    sample_result = result_of(query)
    assert (len(empty_result), empty_result.column_names) == (
        0,
        sample_result.column_names,
    )


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_results_match_reference_sql(result_of, docs, query):
    with duckdb.connect() as connection:
        expected = (
            connection.register("documents", docs)
            .sql(SQL_BY_QUERY[query])
            .to_arrow_table()
        )
    actual = result_of(query)
    assert actual.schema.types == expected.schema.types
    sort_keys = [(name, "ascending") for name in expected.column_names[:2]]
    assert (
        actual.sort_by(sort_keys).to_pylist() == expected.sort_by(sort_keys).to_pylist()
    )


def test_line_dedup_removes_duplicate_lines(per_document):
    result_pdf = per_document(queries.line_dedup)
    before, after = (
        Counter("\n".join(result_pdf[name]).split("\n"))
        for name in ("text", "text_left")
    )
    assert max(count for line, count in after.items() if line) == 1
    assert 0.95 * len(before) < len(after) < len(before)


def test_sequence_packing_preserves_token_ids_with_little_padding(result_of, docs):
    segments = result_of(queries.sequence_packing).to_pandas()
    tokenizer = Tokenizer.from_str(read_tokenizer(queries.TOKENIZER))
    encodings = tokenizer.encode_batch(docs.text.tolist(), add_special_tokens=False)
    token_ids = {
        doc_id: np.array([*enc.ids, 0], "<u4")
        for doc_id, enc in zip(docs.doc_id, encodings, strict=True)
    }
    for segment in segments.itertuples():
        assert (
            zlib.crc32(token_ids[segment.doc_id][segment.start :][: segment.length])
            == segment.ids_crc32
        )
    assert dict(segments.groupby("doc_id").length.sum()) == {
        doc_id: len(ids) for doc_id, ids in token_ids.items()
    }
    sequence_lengths = segments.groupby("sequence_id").length.sum()
    assert sequence_lengths.max() == 1024 and sequence_lengths.mean() > 0.99 * 1024


def test_decontamination_flags_documents_containing_benchmark_items(
    per_document, sample_dir
):
    result_pdf = per_document(queries.benchmark_decontamination)
    benchmark_items = pd.read_parquet(f"{sample_dir}/benchmark.parquet").text
    contains_item = result_pdf.text.map(
        lambda text: any(item in text for item in benchmark_items)
    )
    assert contains_item.any() and result_pdf.contaminated[contains_item].all()
    assert result_pdf.contaminated[~contains_item].mean() < 0.005


def test_language_id_is_accurate_on_held_out_documents(per_document):
    result_pdf = per_document(queries.language_id)
    assert result_pdf.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in result_pdf.doc_id
    ]
    assert (result_pdf.lang_pred == result_pdf.lang)[result_pdf.held_out].mean() > 0.98
    assert result_pdf.score.between(0, 1).all() and result_pdf.rejected.mean() < 0.01


def test_shards_are_balanced_and_preserve_texts(per_document):
    result_pdf = per_document(queries.shuffled_shards)
    assert result_pdf.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in result_pdf.text
    ]
    assert result_pdf["size"].tolist() == [
        len(text.encode()) + 8 for text in result_pdf.text
    ]
    slots_by_shard = result_pdf.groupby("shard").slot.agg(sorted)
    assert (
        list(slots_by_shard.index) == list(range(24))
        and np.ptp(slots_by_shard.map(len)) <= 1
    )
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)


def test_license_scan_finds_every_occurrence(per_document):
    labels_by_phrase = {
        "mit license": "mit",
        "apache license": "apache",
        "general public license": "gpl",
    }
    result_pdf = per_document(queries.license_scan).replace(np.nan, None)
    for row in result_pdf.itertuples():
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", row.text.encode().lower().decode()
        )
        ngrams = (
            (i, " ".join(words[i : i + n]))
            for n in (2, 3)
            for i in range(len(words) - n + 1)
        )
        matches = {
            start: labels_by_phrase[ngram]
            for start, ngram in ngrams
            if ngram in labels_by_phrase
        }
        assert (row.n_words, row.n_base) == (len(words), len(matches))
        assert row.first_word == min(matches, default=None)
        assert row.last_word == max(matches, default=None)
        assert row.base_labels == ",".join(sorted(set(matches.values())))
    assert {"apache,apache-2.0", "cc-by-nc-4.0", "gpl,gpl-3.0", "mit", ""} <= set(
        result_pdf.labels
    )


def test_toxicity_severity_separates_toxic_and_clean_documents(
    per_document, sample_dir
):
    labels = pd.read_parquet(f"{sample_dir}/labels.parquet").rename(
        columns={"toxic": "label"}
    )
    flag_rates = (
        per_document(queries.toxicity_severity)
        .merge(labels)
        .groupby("label")
        .toxic.mean()
    )
    assert flag_rates[0] < 0.01 and flag_rates[1] > 0.9
