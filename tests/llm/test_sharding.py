"""Test that the external shuffle keeps each row once, balances shards and has a reproducible random order."""

from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from xxhash import xxh64_intdigest

from poolflow.llm.buckets import ROW_BYTES, assign_buckets
from poolflow.llm.documents import text_or_empty
from poolflow.llm.sharding import (
    fisher_yates_permutation,
    shuffle_into_shards,
    write_shards,
)
from tests.comparison import collect_rows
from tests.llm.made_up_corpus import EDGE_CASE_ROWS, create_corpus_df, generate_text
from tests.test_plan_shapes import get_final_plan

BUCKET_BYTES = 40 * ROW_BYTES


def test_fisher_yates_permutations_are_uniform():
    rng = np.random.default_rng(0)
    permutation_counts = Counter(
        tuple(fisher_yates_permutation(3, rng)) for _ in range(6000)
    )
    assert len(permutation_counts) == 6 and all(
        900 < count < 1100 for count in permutation_counts.values()
    )


def test_shard_files_contain_each_row_once_in_contiguous_slots(spark, out):
    rows = [
        *enumerate(generate_text(n, 5) for n in range(200)),
        *EDGE_CASE_ROWS,
        (300, generate_text(0, 200_000)),
    ]
    docs_df = create_corpus_df(spark, rows + [(1, "many times")] * 100)
    input_df = docs_df.withColumns({"shard": docs_df.text, "slot": docs_df.doc_id})
    written_df = write_shards(input_df, out, 7, bucket_bytes=BUCKET_BYTES)
    assert Counter(collect_rows(written_df.drop("shard", "slot"))) == Counter(
        collect_rows(docs_df)
    )

    positions = collect_rows(written_df.select("shard", "slot"))
    shard_sizes = Counter(shard for shard, _ in positions)
    assert sorted(shard_sizes) == list(range(7)) and set(shard_sizes.values()) == {
        44,
        45,
    }
    assert sorted(positions) == [
        (shard, slot) for shard in range(7) for slot in range(shard_sizes[shard])
    ]
    for file in Path(out).glob("shard=*/*.parquet"):
        slots = pq.ParquetFile(file).read(["slot"])["slot"].to_pylist()
        assert slots == sorted(slots)


def test_order_depends_on_seed_but_not_on_partitioning(spark):
    docs_df = create_corpus_df(spark, [(n, "one text for all") for n in range(400)])

    def get_shuffled_ids(df, seed: int) -> list[int]:
        shuffled_df = shuffle_into_shards(df, 1000, seed, BUCKET_BYTES)
        return [
            row[-1]
            for row in sorted(
                collect_rows(shuffled_df.select("shard", "slot", "doc_id"))
            )
        ]

    baseline = get_shuffled_ids(docs_df, seed=1)
    assert (
        baseline
        == get_shuffled_ids(docs_df.repartition(7), seed=1)
        != get_shuffled_ids(docs_df, seed=2)
    )
    assert abs(np.corrcoef(baseline, range(400))[0, 1]) < 0.15


def test_texts_are_shuffled_only_once(spark):
    docs_df = spark.range(400).selectExpr("id AS doc_id", "string(id) AS text")
    plan = get_final_plan(shuffle_into_shards(docs_df, 3, bucket_bytes=BUCKET_BYTES))
    assert "Exchange hashpartitioning(bucket" not in plan


def test_duplicate_rows_are_spread_across_buckets(spark):
    docs_df = create_corpus_df(
        spark, [*((n, "own") for n in range(600)), *[(None, "same")] * 600]
    )
    bucketed_df, counts_df, _ = assign_buckets(
        docs_df, text_or_empty(), BUCKET_BYTES, seed=0
    )
    bucket_sizes = dict(collect_rows(counts_df))
    assert bucket_sizes == Counter(
        bucket for (bucket,) in collect_rows(bucketed_df.select("bucket"))
    )
    assert sum(bucket_sizes.values()) == 1200 and max(bucket_sizes.values()) < 80


def test_order_matches_reference_two_pass_shuffle(spark):
    rows = [(n, f"{n:08d}") for n in range(100)]
    seed = 7
    buckets = defaultdict(list)
    for doc_id, text in rows:
        row_hash = 42  # Spark's xxhash64 seed; each value's hash then seeds the next
        for value in (
            seed.to_bytes(4, "little"),
            doc_id.to_bytes(8, "little"),
            text.encode(),
        ):
            row_hash = xxh64_intdigest(value, row_hash)
        signed_hash = (row_hash + 2**63) % 2**64 - 2**63
        buckets[signed_hash % 3].append((signed_hash, doc_id))

    expected_ids = []
    for bucket, entries in sorted(buckets.items()):
        ids = [doc_id for _, doc_id in sorted(entries)]
        rng = np.random.default_rng([seed, bucket])
        for i, j in enumerate(rng.integers(range(len(ids)), len(ids))):
            ids[i], ids[j] = ids[j], ids[i]
        expected_ids += ids
    shuffled_df = shuffle_into_shards(
        create_corpus_df(spark, rows), 4, seed, BUCKET_BYTES
    )
    expected = [
        (*divmod(position, 25), doc_id) for position, doc_id in enumerate(expected_ids)
    ]
    assert (
        sorted(collect_rows(shuffled_df.select("shard", "slot", "doc_id"))) == expected
    )
