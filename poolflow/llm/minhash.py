"""Shingling, MinHash LSH band keys and exact Jaccard comparison of texts."""

import math
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from poolflow.errors import InvalidInputError
from poolflow.llm.words import Words, hash_ngrams, mix64

EMPTY_BIN = np.iinfo(np.uint64).max
PROBE_BATCH_SIZE = 16


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash LSH settings. Texts match if their shingles' Jaccard similarity is `percent` or more.

    Each band has `band_rows` hashes. The number of bands is chosen so that a pair exactly at the
    threshold has a false negative probability (no shared band) of at most `miss_rate`.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 6
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.band_rows) < 1 or not 0 < self.percent <= 100:
            raise InvalidInputError(
                f"sizes must be positive and percent at most 100: {self}"
            )

    @property
    def bands(self) -> int:
        """The number of bands."""
        band_miss_rate = 1 - (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_rate, band_miss_rate)) if band_miss_rate else 1
        )

    def holds(
        self, intersection_sizes: np.ndarray, size_sums: np.ndarray
    ) -> np.ndarray:
        """Check which pairs meet the Jaccard threshold, given their intersection and summed sizes."""
        return 100 * intersection_sizes >= self.percent * (
            size_sums - intersection_sizes
        )


def compute_shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles.

    A non-empty text with fewer than `size` words yields a single shingle.
    """
    words = Words.split(pc.ascii_lower(texts))
    hashes = words.hashes()
    shingles = hash_ngrams(hashes, size)
    shingle_sets = []
    for start, stop in pairwise(words.offsets.tolist()):
        if stop - start < size:
            shingle_sets.append(hash_ngrams(hashes[start:stop], max(stop - start, 1)))
        else:
            ordered = np.sort(shingles[start : stop - size + 1])
            shingle_sets.append(
                ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])]
            )
    return shingle_sets


def compute_signatures(shingle_sets: list[np.ndarray], num_bins: int) -> np.ndarray:
    """Compute one MinHash signature row per set.

    Uses one-permutation hashing with optimal densification (Shrivastava, 2017). The hash range is
    split into bins, each keeping its minimum hash. An empty bin copies the first non-empty bin in a
    random probe sequence that depends only on the empty bin's index.
    """
    shingles = np.concatenate(shingle_sets)
    set_indices = np.repeat(
        np.arange(len(shingle_sets)), [len(hashes) for hashes in shingle_sets]
    )
    bin_indices = (((shingles >> 32) * np.uint64(num_bins)) >> 32).astype(np.int64)
    signatures = np.full((len(shingle_sets), num_bins), EMPTY_BIN)
    np.minimum.at(
        signatures.reshape(-1), set_indices * num_bins + bin_indices, shingles
    )

    is_filled = signatures != EMPTY_BIN
    rows, empty_bins = np.nonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
    for offset in count(0, num_bins * PROBE_BATCH_SIZE):
        if not len(rows):
            return signatures
        probe_hashes = mix64(
            np.arange(offset, offset + num_bins * PROBE_BATCH_SIZE, dtype=np.uint64)
        )
        probes = (
            (probe_hashes % np.uint64(num_bins))
            .astype(np.int32)
            .reshape(num_bins, -1)[empty_bins]
        )
        hits = is_filled[rows[:, None], probes]
        resolved = np.flatnonzero(hits.any(axis=1))
        source_bins = probes[resolved, hits[resolved].argmax(axis=1)]
        signatures[rows[resolved], empty_bins[resolved]] = signatures[
            rows[resolved], source_bins
        ]
        rows = np.delete(rows, resolved)
        empty_bins = np.delete(empty_bins, resolved)


def compute_band_keys(
    shingle_sets: list[np.ndarray], rule: MinHashConfig
) -> np.ndarray:
    """Return one row per set, holding its LSH bucket key for each band."""
    banded = compute_signatures(shingle_sets, rule.bands * rule.band_rows).reshape(
        len(shingle_sets), rule.bands, -1
    )
    keys = hash_ngrams(banded, rule.band_rows)[..., 0] + np.arange(
        rule.bands, dtype=np.uint64
    )
    return keys.view(np.int64)


def merge_labels(
    shingle_sets: list[np.ndarray], labels: np.ndarray, rule: MinHashConfig
) -> np.ndarray:
    """Return the minimum label in each set's connected component. Sets must be non-empty.

    Sets are connected if they meet the similarity threshold or share a label. A pair is compared
    only while its labels differ, and only if both sets have enough shingles that occur in any other
    set. A cluster of near-identical sets therefore costs one pass over its shingles.
    """
    sizes = np.array([len(hashes) for hashes in shingle_sets])
    _, shingle_ids, frequencies = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    shared_ids = [
        ids[frequencies[ids] > 1]
        for ids in np.split(shingle_ids, np.cumsum(sizes)[:-1])
    ]
    shared_counts = np.array([len(ids) for ids in shared_ids])
    labels = labels.copy()
    in_current_set = np.zeros(len(frequencies), bool)

    for i in range(len(shingle_sets) - 1):
        remaining = slice(i + 1, None)
        may_match = rule.holds(
            np.minimum(shared_counts[i], shared_counts[remaining]),
            sizes[i] + sizes[remaining],
        )
        candidates = (
            i + 1 + np.flatnonzero(may_match & (labels[remaining] != labels[i]))
        )
        if not len(candidates):
            continue
        in_current_set[shared_ids[i]] = True
        hits = in_current_set[np.concatenate([shared_ids[j] for j in candidates])]
        in_current_set[shared_ids[i]] = False
        overlaps = np.add.reduceat(
            hits,
            np.cumsum(shared_counts[candidates]) - shared_counts[candidates],
            dtype=np.int64,
        )
        matched_labels = labels[
            np.append(candidates[rule.holds(overlaps, sizes[i] + sizes[candidates])], i)
        ]
        labels[np.isin(labels, matched_labels)] = matched_labels.min()
    return labels
