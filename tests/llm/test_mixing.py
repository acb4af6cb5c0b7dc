"""Tests for source mixing: per-source targets, slot scheduling and word allocation."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, make_df, rows
from vitalake.llm import mixing
from vitalake.llm.queries import plan_source_mix, source_mix


def reference_source_targets(sizes, volume=1.5, max_epochs=2):
    """Compute targets for cyclic weights 3, 1, 2, capping and redistributing until no source exceeds its cap."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while weights:
        words_per_weight = (volume * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        caps = {source: max_epochs * sizes[source] for source in weights}
        capped_targets = {
            source: cap
            for source, cap in caps.items()
            if words_per_weight * weights[source] > cap
        }
        targets |= capped_targets or {
            source: words_per_weight * weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


def test_query_meets_each_source_target_to_nearest_word(spark, data_dir, expected):
    result = rows(source_mix(spark, data_dir))

    expected_word_counts = expected.select(
        "doc_id, len(words), source", "document_words"
    )
    assert_same_rows([(*row[:2], row[5]) for row in result], expected_word_counts)
    sizes, allocated_words = Counter(), Counter()
    for _, size, _, _, num_words, source in result:
        sizes[source] += size
        allocated_words[source] += num_words
        assert 0 <= num_words <= 2 * size
    targets = reference_source_targets(sizes)
    expected_rows = [
        (source, size, float(targets[source])) for source, size in sizes.items()
    ]
    assert_same_rows({(row[5], row[2], row[3]) for row in result}, expected_rows)
    assert all(
        abs(allocated_words[source] - target) <= 0.5
        for source, target in targets.items()
    )


def test_every_schedule_prefix_approximates_source_weights(spark):
    blocks = np.array([9000, 700, 3000, 1])

    slots = sorted(
        rows(
            mixing.assign_source_slots(make_df(spark, stream=range(4), blocks=blocks)),
            "slot",
            "stream",
            "block",
        )
    )

    cumulative_counts = np.eye(4, dtype=int)[[stream for _, stream, _ in slots]].cumsum(
        axis=0
    )
    assert cumulative_counts[-1].tolist() == blocks.tolist()
    assert [block + 1 for *_, block in slots] == [
        cumulative_counts[i, slot[1]] for i, slot in enumerate(slots)
    ]
    # A random order would deviate by about 50 slots.
    assert (
        np.abs(
            cumulative_counts
            - np.outer(np.arange(1, len(slots) + 1), blocks / blocks.sum())
        ).max()
        < 6
    )


def test_blocks_are_full_and_independent_of_partitioning(spark):
    weighted_source_rows = [
        (i, generate_text(i, i % 50), None, "ab"[i % 4 == 0]) for i in range(120)
    ]
    docs = make_documents_df(spark, [*weighted_source_rows, (120, "x", None, "c")])

    def collect_schedule(df):
        sizes_df = mixing.compute_document_sizes(df)
        weights_df = make_df(spark, source=["a", "b", "absent"], weight=[1, 1, 5])
        targets_df = mixing.compute_source_targets(
            sizes_df, weights_df, volume=1, max_epochs=3
        )
        columns = ("slot", "offset", "length", "source", "doc_id", "epoch", "start")
        return sorted(
            rows(mixing.schedule_mix(sizes_df, targets_df, block_words=32), *columns)
        )

    schedule = collect_schedule(docs)

    block_sizes = Counter()
    word_positions = defaultdict(list)
    allocated_words = Counter()
    for slot, offset, length, source, doc_id, epoch, start in schedule:
        assert offset == block_sizes[slot, source]
        block_sizes[slot, source] += length
        allocated_words[source] += length
        word_positions[doc_id, epoch] += range(start, start + length)
    assert allocated_words == {"a": 1321, "b": 1321} and Counter(
        block_sizes.values()
    ) == {32: 82, 9: 2}
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in word_positions.values()
    )
    assert (
        sum(
            len(positions) != doc_id % 50
            for (doc_id, _), positions in word_positions.items()
        )
        <= 2
    )
    assert collect_schedule(docs.repartition(3)) == schedule


@pytest.mark.usefixtures("either_plan")
def test_edge_case_rows_are_deduplicated_before_mixing(odd_docs):
    targets_df, allocations_df = plan_source_mix(odd_docs)

    sizes = Counter()
    for _, text, _, source in set(EDGE_CASE_ROWS):
        sizes[source] += len(split_words(text))
    assert dict(rows(targets_df, "source", "target")) == pytest.approx(
        reference_source_targets(sizes)
    )
    resampled_df = mixing.resample_documents(odd_docs, allocations_df)
    expected_counts = {
        doc_id: round(num_words / size)
        for doc_id, size, num_words in rows(allocations_df, "doc_id", "size", "taken")
        if size
    }
    assert (
        Counter(doc_id for (doc_id,) in rows(resampled_df, "doc_id")) == expected_counts
        and expected_counts[6] == expected_counts[4] == 2
    )
    assert resampled_df.columns == odd_docs.columns


def test_corpus_without_words_produces_empty_mix(spark, no_docs):
    assert rows(
        plan_source_mix(make_documents_df(spark, [(1, None), (2, " ")]))[1],
        "sum(taken)",
        "count(*)",
    ) == [(0, 2)]
    assert rows(plan_source_mix(no_docs)[1]) == []
