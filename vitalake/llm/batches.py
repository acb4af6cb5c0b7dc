"""Text batches stored as contiguous byte arrays for vectorised tokenisation and hashing in numpy."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NEWLINE = ord("\n")
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Spans(NamedTuple):
    """Ordered byte ranges in a batch. The spans of text ``i`` are at ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.bounds)


class TextBatch:
    """Concatenated UTF-8 texts, each terminated by a newline. Null texts are treated as empty."""

    def __init__(self, texts: pa.Array) -> None:
        empty, newline = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(empty), empty, newline
        )
        self.bounds = counts_to_offsets(pc.binary_length(terminated).to_numpy())
        self.data = np.frombuffer(
            terminated.buffers()[2] or b"", np.uint8, self.bounds[-1]
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by ``mask``, which must not select newlines."""
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        return self._spans(edges[::2].copy(), edges[1::2].copy())

    def words(self) -> Spans:
        """Return word spans, splitting on ASCII whitespace."""
        return self.runs(
            (self.data != ord(" "))
            & ((self.data < ord("\t")) | (self.data > ord("\r")))
        )

    def lines(self) -> Spans:
        """Return line spans without the trailing newline, including empty lines."""
        ends = np.flatnonzero(self.data == NEWLINE)
        return self._spans(np.append(0, ends + 1)[:-1], ends)

    def hashes(self, spans: Spans) -> np.ndarray:
        """Return a 64-bit hash of each span's bytes."""
        return hash_ranges(self.data, spans.starts, spans.ends)

    def _spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))


def hash_lowercase_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every ASCII-lowercased word and each text's offsets into those hashes."""
    batch = TextBatch(pc.ascii_lower(texts))
    words = batch.words()
    return batch.hashes(words), words.bounds


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``; an oversized item gets its own slice."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_batches(texts: pa.Array, batch_bytes: int) -> Iterator[pa.Array]:
    """Yield batches of about ``batch_bytes``. Each row counts as at least 1 kB to cover per-text arrays."""
    sizes = np.maximum(pc.binary_length(texts).fill_null(0).to_numpy(), 1024)
    return (texts[batch_slice] for batch_slice in slice_by_size(sizes, batch_bytes))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.append(0, np.cumsum(counts, dtype=np.int64))


def indices_within_groups(counts: np.ndarray) -> np.ndarray:
    """Return each item's index within its group: ``[2, 3]`` gives ``[0, 1, 0, 1, 2]``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """Return each item's group id: ``[2, 3]`` gives ``[0, 0, 1, 1, 1]``."""
    return np.repeat(np.arange(len(counts)), counts)


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each ``values[offsets[i]:offsets[i + 1]]``, or 0 for an empty group."""
    sums = np.zeros(
        len(offsets) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert groups of 64-bit hashes to Arrow lists of int64, since Spark has no unsigned types."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values.view(np.int64)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ``data[start:end]``, reading eight bytes at a time."""
    padded = np.append(data, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            mix64(uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * GOLDEN_GAMMA
        )

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, extra_blocks)
    block_offsets = 8 * (indices_within_groups(extra_blocks) + 1)
    hashes[long_spans] += group_sums(
        hash_blocks(
            starts[span_ids] + block_offsets, lengths[span_ids] - block_offsets
        ),
        counts_to_offsets(extra_blocks),
    )
    return mix64(hashes)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` items starting at each position, zero-padding the end."""
    padded = np.append(hashes, np.zeros(width, np.uint64))
    windows = np.zeros(len(hashes), np.uint64)
    for shift in range(width):
        windows *= GOLDEN_GAMMA
        windows += padded[shift : shift + len(hashes)]
    return mix64(windows)
