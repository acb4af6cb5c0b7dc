"""Tests for best-fit decreasing sharding, compared with a reference that places one group at a time."""

import bisect
import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS
from tests.llm.test_batches import fast_settings
from tests.support import make_df, rows
from vitalake.llm.queries import balanced_shards, read_table
from vitalake.llm.sharding import (
    assign_shards,
    best_fit_decreasing,
    pack_into_shards,
    assign_slots,
    write_shards,
)
from vitalake.llm.trees import AVLTree


def reference_shards(sizes, capacity):
    shards = []
    for size in sorted(sizes, reverse=True):
        if candidates := [shard for shard in shards if sum(shard) + size <= capacity]:
            max(candidates, key=sum).append(size)
        else:
            shards.append([size])
    return shards


def get_shard_contents(runs):
    shards = defaultdict(list)
    for run in runs:
        shards[run.shard] += [run.size] * (run.high - run.low)
    return [shards[shard] for shard in range(len(shards))]


def test_avl_tree_matches_sorted_list_and_stays_balanced():
    rng = random.Random(0)
    tree = AVLTree()
    sorted_keys = []
    for step in range(4000):
        key = (step if step < 2000 else rng.randrange(3000), step)
        tree.add(key)
        bisect.insort(sorted_keys, key)
        if step % 2:
            lower_bound = (rng.randrange(3300),)
            idx = bisect.bisect_left(sorted_keys, lower_bound)
            assert tree.pop_at_least(lower_bound) == (
                sorted_keys.pop(idx) if idx < len(sorted_keys) else None
            )
        assert tree.height <= 1.45 * (len(sorted_keys) + 2).bit_length()


@fast_settings
@given(st.lists(st.integers(1, 24), max_size=80))
def test_histogram_packing_matches_per_group_packing(sizes):
    assert get_shard_contents(
        best_fit_decreasing(list(Counter(sizes).items()), 20)
    ) == reference_shards(sizes, 20)


def test_oversized_group_is_isolated_and_other_shards_are_balanced():
    shard_sizes = list(
        map(
            sum,
            get_shard_contents(
                pack_into_shards([(10**9, 1), (1000, 700), (7, 9000)], 8)
            ),
        )
    )
    assert (
        len(shard_sizes) == 8
        and shard_sizes[0] == 10**9
        and max(shard_sizes[1:]) < 1.01 * min(shard_sizes[1:])
    )


@pytest.mark.usefixtures("either_plan")
def test_groups_are_not_split_across_fixed_capacity_shards(spark):
    rng = random.Random(1)
    df = make_df(
        spark,
        site=rng.choices([None, *range(150)], k=400),
        weight=rng.choices(range(1, 30), k=400),
    )

    assignments = rows(assign_shards(df, "site", "weight", capacity=100))

    group_sizes, shards = Counter(), defaultdict(list)
    for site, weight, shard in assignments:
        group_sizes[site, shard] += weight
    for (_, shard), size in group_sizes.most_common():
        shards[shard].append(size)
    assert len(assignments) == 400 and len(group_sizes) == len(
        {site for site, _ in group_sizes}
    )
    assert [shards[shard] for shard in range(len(shards))] == reference_shards(
        group_sizes.values(), 100
    )


def test_size_rounding_never_exceeds_shard_capacity(spark):
    sizes = random.Random(2).choices(range(10**5, 10**7), k=300)
    sharded_df = assign_shards(
        make_df(spark, unit=range(300), size=sizes), "unit", "size", capacity=10**8
    )

    shard_sizes = [
        shard_size for _, shard_size in rows(sharded_df.groupBy("shard").sum("size"))
    ]
    assert max(shard_sizes) <= 10**8 and len(shard_sizes) == -(-sum(sizes) // 10**8)


def test_balanced_shards_fills_eight_shards_evenly(spark, data_dir):
    texts = dict(rows(read_table(spark, data_dir, "documents"), "doc_id", "text"))

    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    shard_by_text = {}
    for doc_id, size, checksum, law, shard, slot, grown in rows(
        balanced_shards(spark, data_dir)
    ):
        assert shard_by_text.setdefault(texts[doc_id], shard) == shard
        content = (texts.pop(doc_id) or "").encode()
        assert (size, checksum, law, grown) == (
            len(content) + 1,
            zlib.crc32(content),
            "bytes",
            None,
        )
        shard_sizes[shard] += size
        slots_by_shard[shard].append(slot)
    assert (
        not texts
        and sorted(shard_sizes) == list(range(8))
        and max(shard_sizes.values()) < 1.02 * min(shard_sizes.values())
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_edge_case_rows_are_written_once_in_slot_order(odd_docs, tmp_path):
    sized_df = odd_docs.selectExpr("*", "octet_length(text) AS bytes")

    write_shards(
        assign_slots(assign_shards(sized_df, "text", "bytes", shards=3)),
        str(tmp_path / "out"),
    )

    shards = [
        [
            row
            for file in sorted(shard_dir.glob("*.parquet"))
            for row in pyarrow.parquet.read_table(file).to_pylist()
        ]
        for shard_dir in sorted(tmp_path.glob("out/shard=*"))
    ]
    assert len(shards) == 3 and all(
        [row["slot"] for row in shard] == list(range(len(shard))) for shard in shards
    )
    written_rows = Counter(
        (row["doc_id"], row["text"], row["size"]) for shard in shards for row in shard
    )
    assert written_rows == Counter(
        (doc_id, text, "extra") for doc_id, text, *_ in EDGE_CASE_ROWS
    )


def test_assign_shards_handles_empty_input_and_requires_shards_or_capacity(no_docs):
    assert rows(assign_slots(assign_shards(no_docs, "text", "doc_id", shards=8))) == []
    with pytest.raises(ValueError, match="either"):
        assign_shards(no_docs, "text", "doc_id")
