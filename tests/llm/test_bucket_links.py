"""Test link detection in overlapping buckets against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import lit

from poolflow.llm import bucket_links
from poolflow.sources.tables import create_local_df
from tests.comparison import collect_rows


@pytest.mark.parametrize("block_lines", [256, 3])
def test_cross_component_pairs_sharing_a_bucket_are_compared_once(
    spark, monkeypatch, block_lines
):
    monkeypatch.setattr(bucket_links, "BLOCK_LINES", block_lines)
    rng, large_bucket = Random(1), list(range(20))
    # Identical, nested, nearly nested, single-component, single-line and random buckets.
    buckets = [
        large_bucket,
        large_bucket,
        large_bucket[:9],
        [*large_bucket[5:], 50],
        [*range(30, 40)],
        [*range(29, 40)],
        [51],
    ]
    buckets += [rng.sample(range(60), rng.randint(2, 12)) for _ in range(25)]
    component_ids = [
        30 if 30 <= node < 40 else node - (node % 7 == 1) for node in range(60)
    ]

    rows = [
        (bucket_id, node, component_ids[node])
        for bucket_id, nodes in enumerate(buckets)
        for node in nodes
    ]
    members_df = create_local_df(spark, rows, "bucket long, node long, component long")
    lines_df = create_local_df(
        spark, [(n, str(n)) for n in range(60)], "node long, wording string"
    )
    links_df = bucket_links.find_missing_links(
        members_df, lines_df, lambda *_: lit(True)
    )

    node_pairs = {pair for nodes in buckets for pair in combinations(sorted(nodes), 2)}
    component_pairs = [
        (component_ids[right], component_ids[left]) for left, right in node_pairs
    ]
    assert Counter(collect_rows(links_df)) == Counter(
        pair for pair in component_pairs if pair[0] != pair[1]
    )
