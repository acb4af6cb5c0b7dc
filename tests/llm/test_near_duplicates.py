"""Tests for near-duplicate detection against a brute-force reference. The texts and edits are synthetic."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    ascii_lower,
    generate_text,
    split_words,
)
from tests.llm.test_batches import TEXTS, fast_settings
from tests.support import assert_same_rows, make_df, force_large_data_plans, rows
from vitalake.llm import near_duplicates
from vitalake.llm.components import connected_components
from vitalake.llm.minhash import (
    LshForestSettings,
    compute_shingle_sets,
    compute_sketches,
)
from vitalake.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from vitalake.llm.queries import near_duplicate_groups


def shingles_of(text):
    words = split_words(ascii_lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(texts, threshold_percent):
    shingles = dict(enumerate(map(shingles_of, texts)))
    edges = [
        (a, b)
        for a, b in itertools.combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= threshold_percent * len(shingles[a] | shingles[b])
    ]
    return [
        (node, len(shingles[node]), root, node == root)
        for node, root in reference_connected_components(shingles, edges).items()
    ]


def replace_words(text, positions, replacement):
    return " ".join(
        replacement if i in positions else word for i, word in enumerate(text.split())
    )


@fast_settings
@given(TEXTS)
def test_hashed_shingle_overlap_matches_word_tuple_overlap(texts):
    hashes, offsets = compute_shingle_sets(pa.array(texts, pa.string()), 5)

    hashes_per_text = [part.tolist() for part in np.split(hashes, offsets[1:-1])]
    for (hashes_a, shingles_a), (hashes_b, shingles_b) in itertools.product(
        zip(hashes_per_text, map(shingles_of, texts), strict=True), repeat=2
    ):
        assert (len(hashes_a), len(set(hashes_a) & set(hashes_b))) == (
            len(shingles_a),
            len(shingles_a & shingles_b),
        )


def test_signature_and_root_collision_rates_follow_jaccard_similarity():
    settings = LshForestSettings(percent=85)
    texts = [
        text
        for seed in range(400)
        for text in (
            generate_text(seed, 104),
            " ".join(generate_text(seed, 104).split()[:89]),
        )
    ]

    sketches = compute_sketches(pa.array(texts), settings)

    signatures = np.frombuffer(b"".join(sketches["signature"]), np.uint8).reshape(
        400, 2, -1
    )
    roots = sketches["roots"].flatten().to_numpy().reshape(400, 2, -1)
    match_counts = (signatures[:, 0] == signatures[:, 1]).sum(axis=1)
    root_collisions = roots[:, 0] == roots[:, 1]
    assert match_counts.mean() / settings.hashes == pytest.approx(0.85, abs=0.01)
    assert match_counts.var() == pytest.approx(settings.hashes * 0.85 * 0.15, rel=0.25)
    assert root_collisions.mean() == pytest.approx(0.85**5, abs=0.02)
    assert (
        root_collisions.any(axis=1).all()
        and match_counts.min() >= settings.least_agreement
    )


def test_query_matches_reference_sql(spark, data_dir, expected):
    expected.check(near_duplicate_groups(spark, data_dir), "near_duplicate_groups")


def test_no_false_negatives_in_dense_cluster_near_threshold(spark):
    rng = random.Random(0)
    template = generate_text(0, 120)
    chain_words = generate_text(1, 300).split()
    # Variants share edits, so each text has a few near-duplicates among many candidates just below the threshold.
    texts = [
        replace_words(template, rng.sample(range(4, 116, 5), 5), "edit")
        for _ in range(260)
    ]
    texts += [
        replace_words(template, rng.sample(range(120), i % 5), f"own{i}")
        for i in range(60)
    ]
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 200, 6)]
    texts += [" ".join(generate_text(2, 104).split()[:length]) for length in (104, 89)]
    texts += [" ".join(generate_text(3, 104).split()[:length]) for length in (104, 88)]
    texts += [template.upper().replace(" ", "\n ")] * 100 + [
        "a b",
        "A  B",
        "a b c",
        "é",
        "É",
    ]
    rng.shuffle(texts)
    settings = LshForestSettings(percent=85, leaf_size=2, block_members=40)

    with force_large_data_plans(spark):
        result = find_near_duplicates(
            make_documents_df(spark, enumerate(texts)), settings
        )

    assert_same_rows(rows(result), brute_force_near_duplicates(texts, 85))


def test_variants_similar_only_to_their_template_skip_tile_search(spark, monkeypatch):
    rng = random.Random(1)
    template = generate_text(4, 150)
    searched_rows = []
    texts = [
        replace_words(template, rng.sample(range(4, 146, 5), 2 + i % 2), f"own{i}")
        for i in range(400)
    ]
    texts.append(template)
    original_search = near_duplicates._search_tiles
    monkeypatch.setattr(
        near_duplicates,
        "_search_tiles",
        lambda *args: searched_rows.extend(rows(args[0])) or original_search(*args),
    )

    result = find_near_duplicates(
        make_documents_df(spark, enumerate(texts)),
        LshForestSettings(percent=85, block_members=8),
    )

    assert_same_rows(rows(result), brute_force_near_duplicates(texts, 85))
    assert searched_rows == []


def test_connected_components_of_chains_and_stars_across_partitions(spark):
    nodes = random.Random(0).sample(range(-500, 500), 300)
    edges = [
        *itertools.pairwise(nodes[:60]),
        *((999, node) for node in nodes[60:200]),
        (nodes[0], nodes[0]),
    ]
    edges += zip(nodes[200::2], nodes[201::2], strict=True)
    left, right = zip(*edges, strict=True)

    result = connected_components(
        make_df(spark, node=left, parent=right), edges_per_task=100
    )

    expected_roots = reference_connected_components([*nodes, 999], edges).items()
    assert_same_rows(
        rows(result), [(node, root) for node, root in expected_roots if node != root]
    )


def test_handles_edge_case_rows(spark, odd_docs):
    docs = odd_docs.unionByName(
        make_documents_df(
            spark, [(9, LONG_TEXT + " more"), (None, generate_text(2))], clashing=True
        )
    )

    result = find_near_duplicates(docs)

    canonical_rows = [
        (doc_id, len(shingles_of(text)), doc_id, True)
        for doc_id, text, *_ in EDGE_CASE_ROWS
        if doc_id != 7
    ]
    assert_same_rows(
        rows(result),
        [
            *canonical_rows,
            (7, 76, 6, False),
            (9, 39_997, 5, False),
            (None, 76, None, True),
        ],
    )


def test_empty_input_preserves_columns(no_docs):
    deduplicated_df = drop_near_duplicates(no_docs)
    assert deduplicated_df.columns == no_docs.columns and rows(deduplicated_df) == []
