"""Text shingling, MinHash signatures and pairwise comparison within bounded-size tiles."""

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from vitalake.llm.batches import (
    GOLDEN_GAMMA,
    to_list_array,
    counts_to_offsets,
    group_sums,
    hash_lowercase_words,
    mix64,
    counts_to_group_ids,
    indices_within_groups,
    hash_windows,
)

SKETCH_SCHEMA = pa.schema(
    {
        "size": pa.int64(),
        "fingerprint": pa.binary(),
        "roots": pa.list_(pa.int64()),
        "signature": pa.binary(),
    }
)


@dataclass(frozen=True)
class LshForestSettings:
    """Similarity threshold and LSH forest parameters for near-duplicate detection.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of
    at least ``percent``. They collide in a tree if they share its first ``root_depth`` hashes. The
    tree count is chosen so that a pair at the threshold never collides with probability at most ``miss``.
    The remaining settings limit the work per task and do not affect the result.
    """

    percent: int = 80
    shingle_words: int = 5
    root_depth: int = 5
    miss: float = 1e-6
    leaf_size: int = 6
    block_members: int = 128
    block_shingles: int = 250_000
    edges_per_task: int = 1_000_000

    @property
    def trees(self) -> int:
        """The number of trees, each with its own signature ordering."""
        tree_miss_prob = 1 - (self.percent / 100) ** self.root_depth
        return max(
            2, math.ceil(math.log(self.miss) / math.log(max(tree_miss_prob, self.miss)))
        )

    @property
    def hashes(self) -> int:
        """The length of a signature."""
        return self.trees * self.root_depth

    @property
    def least_agreement(self) -> int:
        """The number of matching hashes to require, with a false negative rate below ``miss`` at the threshold."""
        match_prob = self.percent / 100
        binomial_pmf = np.ones(1)
        for _ in range(self.hashes):
            binomial_pmf = np.convolve(binomial_pmf, [1 - match_prob, match_prob])
        return sum(
            cumulative_prob < self.miss
            for cumulative_prob in accumulate(binomial_pmf.tolist())
        )


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as a flat array with per-text offsets.

    A text with fewer than ``width`` words has one shingle; a text with no words has none.
    """
    word_hashes, offsets = hash_lowercase_words(texts)
    lengths = np.diff(offsets)
    padded = np.insert(word_hashes, np.repeat(offsets[1:], width - 1), 0)
    counts = np.maximum(lengths - width + 1, lengths > 0)
    starts = np.repeat(
        counts_to_offsets(lengths + width - 1)[:-1], counts
    ) + indices_within_groups(counts)
    shingles = hash_windows(padded, width)[starts]
    offsets = counts_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    distinct_mask = shingles != np.roll(shingles, 1)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return shingles[distinct_mask], counts_to_offsets(
        group_sums(distinct_mask, offsets)
    )


def compute_sketches(texts: pa.Array, settings: LshForestSettings) -> dict[str, object]:
    """Compute the :data:`SKETCH_SCHEMA` columns for each text.

    ``fingerprint`` is a 128-bit hash of the shingle set. ``signature`` holds one byte per MinHash
    value. ``roots`` holds one bucket key per tree, hashed from the full MinHash values in its prefix.
    """
    shingles, offsets = compute_shingle_sets(texts, settings.shingle_words)
    has_shingles = np.diff(offsets) > 0
    values = (shingles >> 32).astype(np.uint32)
    starts = offsets[:-1][has_shingles]
    salts = mix64(np.arange(1, settings.hashes + 1, dtype=np.uint64) * GOLDEN_GAMMA)
    minhashes, permuted = np.zeros(
        (len(texts), settings.hashes), np.uint64
    ), np.empty_like(values)
    for column, (multiplier, increment) in enumerate(
        salts.view(np.uint32).reshape(-1, 2)
    ):
        np.multiply(values, multiplier | 1, out=permuted)
        permuted += increment
        minhashes[has_shingles, column] = np.minimum.reduceat(permuted, starts)
    minhashes = mix64(minhashes + salts)
    roots = minhashes.reshape(-1, settings.root_depth).sum(axis=1)
    fingerprints = np.stack(
        [group_sums(shingles, offsets), group_sums(mix64(shingles), offsets)], axis=1
    )
    return {
        "size": np.diff(offsets),
        "fingerprint": [row.tobytes() for row in fingerprints],
        "roots": to_list_array(roots, np.arange(len(texts) + 1) * settings.trees),
        "signature": [row.tobytes() for row in minhashes.astype(np.uint8)],
    }


def has_candidate_match(tile: pa.Table, min_matches: int) -> np.ndarray:
    """Return a mask of the tile's rows whose signature is similar to one in another component.

    In a two-block tile, pairs within a block are skipped because that block's own tile covers them.
    Pairs that share a root in an earlier tree are skipped because that tree covers them.
    """
    n_rows, tree = len(tile), tile["tree"][0].as_py()
    signatures = np.frombuffer(
        b"".join(tile["signature"].to_pylist()), np.uint8
    ).reshape(n_rows, -1)
    earlier_roots = (
        tile["roots"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(n_rows, -1)[:, :tree]
    )
    component = tile["component"].to_numpy()
    block = tile["block"].to_numpy()
    left, right = (
        np.flatnonzero(block == tile[side][0].as_py()) for side in ("low", "high")
    )

    match_counts = np.zeros((len(left), len(right)), np.uint16)
    for left_hashes, right_hashes in zip(
        signatures[left].T.copy(), signatures[right].T.copy(), strict=True
    ):
        match_counts += left_hashes[:, None] == right_hashes
    is_candidate = (match_counts >= min_matches) & (
        component[left, None] != component[right]
    )
    for roots in earlier_roots.T:
        is_candidate &= roots[left, None] != roots[right]
    has_match = np.zeros(n_rows, bool)
    has_match[left[is_candidate.any(axis=1)]] = has_match[
        right[is_candidate.any(axis=0)]
    ] = True
    return has_match


def find_similar_pairs(
    shingle_sets: pa.ListArray, labels: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairs of different labels whose sets meet the Jaccard threshold, computed exactly with bit vectors."""
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    _, shingle_ids, doc_freqs = np.unique(
        shingle_sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = (doc_freqs > 1)[shingle_ids]
    bit_index = (np.cumsum(doc_freqs > 1) - 1)[shingle_ids[is_shared]]
    vectors = np.zeros(
        (len(shingle_sets), np.count_nonzero(doc_freqs > 1) // 64 + 1), np.uint64
    )
    np.add.at(
        vectors,
        (counts_to_group_ids(sizes)[is_shared], bit_index // 64),
        np.uint64(1) << (bit_index % 64).view(np.uint64),
    )

    intersection_sizes = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    for row, vector in enumerate(vectors):
        other_rows = np.flatnonzero(labels > labels[row])
        intersection_sizes[row, other_rows] = np.bitwise_count(
            vectors[other_rows] & vector
        ).sum(axis=1)
    left, right = np.nonzero(
        100 * intersection_sizes
        >= percent * (sizes[:, None] + sizes - intersection_sizes)
    )
    return labels[left], labels[right]
