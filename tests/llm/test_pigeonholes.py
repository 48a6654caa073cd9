"""Test SimHash candidate bucketing against a brute-force grouping by every masked key."""

from collections import Counter, defaultdict
from random import Random

import pytest

from poolflow.llm import pigeonholes
from poolflow.llm.pigeonholes import (
    build_block_masks,
    assign_candidate_buckets,
    group_masks_by_route,
)
from poolflow.llm.simhash import SIMHASH_BITS
from poolflow.sources.tables import create_local_df
from tests.comparison import collect_rows


def make_near_duplicate_hashes() -> list[int]:
    """Return random hashes and near-duplicates of some, with a third of the rows in one skewed cluster."""
    rng = Random(1)
    unrelated = [rng.getrandbits(SIMHASH_BITS) for _ in range(150)]
    originals = [*unrelated[:50], *unrelated[:1] * 100]
    near_duplicates = [
        h ^ (1 << rng.randrange(SIMHASH_BITS)) ^ (1 << rng.randrange(SIMHASH_BITS))
        for h in originals
    ]
    return [*unrelated, *near_duplicates, 0, 0, 2**SIMHASH_BITS - 1]


def count_bucket_groups(key_node_pairs: list[tuple]) -> Counter:
    nodes_by_key = defaultdict(list)
    for key, node in key_node_pairs:
        nodes_by_key[key].append(node)
    return Counter(tuple(sorted(nodes)) for nodes in nodes_by_key.values())


def assert_finds_shared_buckets(
    spark, hashes: list[int], blocks: int, distance: int
) -> None:
    nodes = list(enumerate(hashes))
    masks = build_block_masks(blocks, distance)
    all_groups = count_bucket_groups(
        [((mask, simhash & mask), node) for node, simhash in nodes for mask in masks]
    )
    buckets_df = assign_candidate_buckets(
        create_local_df(spark, nodes, "node long, simhash long"), blocks, distance
    )
    expected = {
        members: count for members, count in all_groups.items() if len(members) > 1
    }
    assert (
        count_bucket_groups(collect_rows(buckets_df.select("bucket", "node")))
        == expected
    )


@pytest.mark.parametrize("blocks", range(1, 10))
def test_each_mask_is_assigned_to_one_route_that_is_its_submask(blocks):
    for distance in range(blocks):
        masks_by_route = group_masks_by_route(blocks, distance)
        routed_masks = [
            mask
            for route, masks in masks_by_route.items()
            for mask in masks
            if mask & route == route
        ]
        assert sorted(routed_masks) == sorted(build_block_masks(blocks, distance))


@pytest.mark.parametrize(("blocks", "distance"), [(6, 3), (4, 3), (8, 3), (1, 0)])
def test_candidate_buckets_match_brute_force(spark, monkeypatch, blocks, distance):
    monkeypatch.setattr(pigeonholes, "CELL_HASHES", 10)
    assert_finds_shared_buckets(spark, make_near_duplicate_hashes(), blocks, distance)


@pytest.mark.usefixtures("nothing_is_broadcast")
@pytest.mark.parametrize("limit", [0, 20])
def test_cells_over_list_limit_keep_all_buckets(spark, monkeypatch, limit):
    monkeypatch.setattr(pigeonholes, "CELL_HASHES", 10)
    monkeypatch.setattr(pigeonholes, "LIST_LIMIT", limit)
    assert_finds_shared_buckets(spark, make_near_duplicate_hashes(), 6, 3)


def test_empty_input_returns_no_buckets(spark):
    assert_finds_shared_buckets(spark, [], 6, 3)
