"""Near-duplicate clustering with an LSH forest over MinHash signatures.

Each tree reads the signature from a different offset, giving a different sort order. Texts that
share a tree's leading hashes, its *root*, form a *region* (an LSH bucket).

1. Deduplicate documents with identical shingle sets, regardless of the number of copies.
2. Within each region, generate candidates by longest common prefix, at the depth where at most
   ``leaf_size`` texts remain. This yields a few candidates per text and tree, and all pairs only
   in regions no larger than a leaf. Verify the candidates against the full shingle sets.
3. These matches merge most of a dense region into one component. In unresolved regions, prune texts
   with too many unique shingles to match. In large regions, compare the rest with a hub text.
4. Compare the remaining texts exhaustively, in bounded-size tiles that return only edges between
   components. No step caps the number of matches per text.
"""

import pyarrow as pa
from pyspark.sql import DataFrame

from vitalake.functions.sql import Sql
from vitalake.llm.batches import to_list_array
from vitalake.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    compute_star_edges,
)
from vitalake.llm.frames import (
    annotate,
    pack_payload,
    join_broadcast_or_salted,
    join_salted,
    unpack_payload,
)
from vitalake.llm.minhash import (
    SKETCH_SCHEMA,
    LshForestSettings,
    has_candidate_match,
    compute_shingle_sets,
    find_similar_pairs,
    compute_sketches,
)
from vitalake.operators.relational import aggregate, with_columns, project
from vitalake.operators.sizing import (
    broadcast_if_small,
    is_small,
    materialize,
    materialize_with_cleanup,
)

# Number of signature bytes in a text's tree path below the root, encoded as one integer.
_PATH_DEPTH = 7
# Larger regions are salted into sort partitions of about this size so no task holds an entire region.
_MEMBERS_PER_PART = 256
# For regions with up to this many blocks, a tiled search is faster than finding a hub.
_MAX_BLOCKS_WITHOUT_HUB = 8
_TILE_KEYS = ("root", "low", "high")


def find_near_duplicates(
    docs: DataFrame, settings: LshForestSettings = LshForestSettings()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per row.

    The component id is the smallest id in the connected component, and that document is kept.
    Words are split on ASCII whitespace, with A-Z lowercased. Rows with null or empty text, or a
    null id, never match and are always kept. Duplicate rows each get the same result; different
    texts must have different ids. Empty input returns an empty result.
    """
    typed_docs = project(docs, doc_id="bigint(doc_id)", text="string(text)")
    return materialize_with_cleanup(
        docs.sparkSession, lambda: _label_documents(typed_docs, settings)
    )


def drop_near_duplicates(
    docs: DataFrame, settings: LshForestSettings = LshForestSettings()
) -> DataFrame:
    """Return the rows of ``docs`` kept by :func:`find_near_duplicates`, deduplicated on id and text."""
    duplicate_ids = (
        find_near_duplicates(docs, settings).filter("NOT kept").select("doc_id")
    )
    retained = pack_payload(docs, doc_id="doc_id", digest="xxhash64(text)").join(
        broadcast_if_small(duplicate_ids), "doc_id", "anti"
    )
    return unpack_payload(retained.dropDuplicates(["doc_id", "digest"]))


def _label_documents(docs: DataFrame, settings: LshForestSettings) -> DataFrame:
    sketches = materialize(
        annotate(
            docs, lambda texts: compute_sketches(texts, settings), SKETCH_SCHEMA
        ).drop("text")
    )
    is_matchable = "size > 0 AND doc_id IS NOT NULL"
    texts = materialize(
        aggregate(
            sketches.filter(is_matchable),
            *SKETCH_SCHEMA.names,
            doc_id="min(doc_id)",
            copies="count(*)",
        )
    )

    branches = _find_candidate_branches(texts, settings)
    sets = _compute_candidate_shingles(docs, branches, settings)
    neighbours = _find_neighbour_pairs(branches, settings).join(
        project(sets, parent="doc_id", theirs="shingles"), "parent"
    )
    parents = connected_components(
        _verify_pairs(_with_node_shingles(neighbours, sets), settings),
        settings.edges_per_task,
    )
    unresolved = _find_unresolved_members(branches, parents, settings)
    if not unresolved.isEmpty():
        candidates = _prune_unmatchable(unresolved, sets, settings)
        large_region_members = candidates.filter(
            f"region_size > {_MAX_BLOCKS_WITHOUT_HUB * settings.block_members}"
        )
        if not large_region_members.isEmpty():
            hub_edges = _verify_pairs(
                _with_pair_shingles(_build_hub_pairs(large_region_members), sets),
                settings,
            )
            parents = connected_components(
                parents.unionByName(hub_edges), settings.edges_per_task
            )
            candidates = materialize(
                _with_component(candidates.drop("component"), parents)
            )
        tile_edges = _search_tiles(
            _assign_tiles(candidates, texts, settings), sets, settings
        )
        parents = connected_components(
            parents.unionByName(tile_edges), settings.edges_per_task
        )

    component_lookup = materialize(
        _with_component(texts.select("fingerprint", "copies", "doc_id"), parents).drop(
            "doc_id"
        )
    )
    joined = join_salted(
        sketches.filter(is_matchable),
        component_lookup,
        "fingerprint",
        rows_per_key="copies",
        spread="doc_id",
    )
    labelled = joined.drop("copies").unionByName(
        with_columns(sketches.filter(f"NOT ({is_matchable})"), component="doc_id")
    )
    return project(
        labelled,
        "doc_id",
        n_shingles="size",
        component_id="component",
        kept="doc_id <=> component",
    )


def _with_region_stats(rows: DataFrame, regions: DataFrame) -> DataFrame:
    """Join each row to its region's statistics, which must include the ``members`` count."""
    return join_broadcast_or_salted(
        rows, materialize(regions), "root", rows_per_key="members", spread="doc_id"
    )


def _semi_join_by_id(wide_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Filter ``wide_df`` to the ids in ``rows``, broadcasting small id sets to avoid a shuffle."""
    ids = rows.select("doc_id")
    return wide_df.join(
        broadcast_if_small(ids if is_small(ids) else materialize(ids.distinct())),
        "doc_id",
        "semi",
    )


def _with_component(rows: DataFrame, parents: DataFrame) -> DataFrame:
    joined = rows.join(parents.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return project(joined, *rows.columns, component="coalesce(parent, doc_id)")


def _find_candidate_branches(
    texts: DataFrame, settings: LshForestSettings
) -> DataFrame:
    """Return one row per text and tree, excluding singleton regions."""
    entries = texts.selectExpr(
        "doc_id", "size", "signature", "posexplode(roots) AS (tree, root)"
    )
    regions = aggregate(entries, "root", members="count(*)").filter("members > 1")
    path_bytes = f"substring(concat(signature, signature), (tree + 1) * {settings.root_depth} + 1, {_PATH_DEPTH})"
    candidates = _with_region_stats(
        project(entries, "root", "tree", "doc_id", "size", path=path_bytes), regions
    )
    return materialize(with_columns(candidates, path="bigint(conv(hex(path), 16, 10))"))


def _compute_candidate_shingles(
    docs: DataFrame, branches: DataFrame, settings: LshForestSettings
) -> DataFrame:
    """Compute shingle sets only for texts that share a region with another text in at least one tree."""
    shingled = annotate(
        _semi_join_by_id(docs, branches).distinct(),
        lambda texts: {
            "shingles": to_list_array(
                *compute_shingle_sets(texts, settings.shingle_words)
            )
        },
        pa.schema({"shingles": pa.list_(pa.int64())}),
    )
    return materialize(shingled.drop("text"))


def _find_neighbour_pairs(
    branches: DataFrame, settings: LshForestSettings
) -> DataFrame:
    """Return candidate pairs that are adjacent in a tree's sort order or share a leaf."""
    window = "PARTITION BY root, part ORDER BY path, doc_id"
    leaf_size = settings.leaf_size

    def common_prefix_length(other_path: Sql) -> Sql:
        return f"{_PATH_DEPTH} - if(path = {other_path}, 0, (length(hex(path ^ {other_path})) + 1) DIV 2)"

    # A prefix shared with the row leaf_size positions ahead covers too many texts for one leaf,
    # so every text in that range must go one level deeper.
    salted = with_columns(
        branches,
        part=f"pmod(xxhash64(root, doc_id), ceil(members / {_MEMBERS_PER_PART}))",
    )
    with_lookahead = with_columns(
        salted, far=f"lead(path, {leaf_size}) OVER ({window})"
    )
    lead_exprs = (
        f"lead(struct(doc_id, size, path), {step}) OVER ({window})"
        for step in range(1, max(leaf_size, 2))
    )
    with_neighbours = with_columns(
        with_lookahead,
        depth=f"coalesce(max({common_prefix_length('far')}) OVER ({window} ROWS {leaf_size} PRECEDING) + 1, 0)",
        others=f"array({', '.join(lead_exprs)})",
    )
    pairs = with_neighbours.selectExpr(
        "doc_id", "size", "path", "depth", "posexplode(others) AS (step, other)"
    ).filter(
        f"""other.doc_id != doc_id AND (step = 0 OR {common_prefix_length("other.path")} >= depth)
        AND 100 * least(size, other.size) >= {settings.percent} * greatest(size, other.size)"""
    )
    return project(
        pairs,
        node="greatest(doc_id, other.doc_id)",
        parent="least(doc_id, other.doc_id)",
    ).distinct()


def _with_node_shingles(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    return pairs.join(project(sets, node="doc_id", ours="shingles"), "node")


def _with_pair_shingles(hub_pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Join both shingle sets to each pair, handling skew because hubs, unlike neighbours, can be hot keys."""
    pair_counts = aggregate(hub_pairs, "parent", partners="count(*)")
    hubs = materialize(
        pair_counts.join(project(sets, parent="doc_id", theirs="shingles"), "parent")
    )
    return join_broadcast_or_salted(
        _with_node_shingles(hub_pairs, sets),
        hubs,
        "parent",
        rows_per_key="partners",
        spread="node",
    )


def _verify_pairs(pairs: DataFrame, settings: LshForestSettings) -> DataFrame:
    """Keep pairs whose full shingle sets, ``ours`` and ``theirs``, meet the Jaccard threshold."""
    intersection_size = "bigint(size(array_intersect(ours, theirs)))"
    is_similar = f"{100 + settings.percent} * {intersection_size} >= {settings.percent} * (bigint(size(ours)) + size(theirs))"
    return pairs.filter(is_similar).select("node", "parent")


def _find_unresolved_members(
    branches: DataFrame, parents: DataFrame, settings: LshForestSettings
) -> DataFrame:
    """Return members of regions that are larger than a leaf and still contain multiple components."""
    members = _with_component(
        branches.filter(f"members > {settings.leaf_size}").drop("path"), parents
    )
    regions = aggregate(
        members,
        "root",
        "members",
        smallest="min(size)",
        divided="min(component) < max(component)",
    )
    return materialize(
        _with_region_stats(members.drop("members"), regions.filter("divided"))
    )


def _prune_unmatchable(
    members: DataFrame, sets: DataFrame, settings: LshForestSettings
) -> DataFrame:
    """Drop texts that provably have too many unique shingles to meet the similarity threshold.

    This eliminates, in linear time, large groups of template variants that each have unique content.
    """
    doc_shingles = project(
        _semi_join_by_id(sets, members), "doc_id", shingle="explode(shingles)"
    )
    doc_freqs = aggregate(
        doc_shingles, "shingle", holders="count(*)", doc_id="min(doc_id)"
    )
    unique_counts = aggregate(doc_freqs.filter("holders = 1"), "doc_id", own="count(*)")
    overlap_bounds = with_columns(
        members.join(unique_counts, "doc_id", "left").fillna({"own": 0}),
        common="size - own",
    )
    candidates = overlap_bounds.filter(
        f"100 * common >= {settings.percent} * (size + greatest(smallest - common, 0))"
    )
    return materialize(
        project(
            candidates,
            "root",
            "tree",
            "doc_id",
            "size",
            "own",
            "component",
            region_size="members",
        )
    )


def _build_hub_pairs(members: DataFrame) -> DataFrame:
    """Pair each region's hub, the text with the fewest unique shingles, with members of other components.

    This links variants that are similar to their template but not to each other in linear time.
    """
    regions = aggregate(
        members, "root", members="count(*)", hub="min(struct(own, doc_id, component))"
    )
    with_hubs = _with_region_stats(members, regions)
    pairs = project(
        with_hubs.filter("component != hub.component"),
        node="doc_id",
        parent="hub.doc_id",
    )
    return materialize(pairs.distinct())


def _assign_tiles(
    members: DataFrame, texts: DataFrame, settings: LshForestSettings
) -> DataFrame:
    """Hash each region's members into blocks and replicate them to the tiles (block pairs) to compare.

    The largest component gets dedicated blocks, which are never paired with each other.
    """

    def block_count_expr(n_members: Sql, n_shingles: Sql) -> Sql:
        required_blocks = f"greatest(({n_members}) / {settings.block_members}, ({n_shingles}) / {settings.block_shingles})"
        return f"least(ceil({required_blocks}), {n_members})"

    components = aggregate(
        members, "root", "component", members="count(*)", shingles="sum(size)"
    )
    largest_component = "max(struct(members, shingles, component))"
    regions = aggregate(
        components,
        "root",
        main=largest_component,
        members="sum(members)",
        shingles="sum(shingles)",
    )
    block_counts = project(
        regions.filter("members > main.members"),
        "root",
        "members",
        main_component="main.component",
        main_blocks=block_count_expr("main.members", "main.shingles"),
        open_blocks=block_count_expr(
            "members - main.members", "shingles - main.shingles"
        ),
    )
    with_signatures = texts.select("doc_id", "roots", "signature").join(
        broadcast_if_small(members), "doc_id"
    )
    in_main = "component = main_component"
    doc_hash = "xxhash64(doc_id)"
    with_blocks = with_columns(
        _with_region_stats(with_signatures, block_counts),
        block=f"if({in_main}, open_blocks + pmod({doc_hash}, main_blocks), pmod({doc_hash}, open_blocks))",
        other=f"explode(sequence(0, open_blocks - 1 + if({in_main}, 0, main_blocks)))",
    )
    output_columns = (
        "root",
        "tree",
        "block",
        "doc_id",
        "component",
        "roots",
        "signature",
    )
    return project(
        with_blocks,
        *output_columns,
        low="least(block, other)",
        high="greatest(block, other)",
    )


def _search_tiles(
    tiles: DataFrame, sets: DataFrame, settings: LshForestSettings
) -> DataFrame:
    """Find edges between components, prefiltering each tile by signature before joining full shingle sets."""
    min_matches = settings.least_agreement
    percent = settings.percent
    candidate_columns = [*_TILE_KEYS, "doc_id", "component"]

    def filter_candidates(tile: pa.Table) -> pa.Table:
        return tile.select(candidate_columns).filter(
            has_candidate_match(tile, min_matches)
        )

    def find_edges(tile: pa.Table) -> pa.Table:
        return compute_star_edges(
            *find_similar_pairs(
                tile["shingles"].combine_chunks(), tile["component"].to_numpy(), percent
            )
        )

    candidates = tiles.groupBy(*_TILE_KEYS).applyInArrow(
        filter_candidates, tiles.select(candidate_columns).schema
    )
    with_sets = sets.join(broadcast_if_small(materialize(candidates)), "doc_id")
    return with_sets.groupBy(*_TILE_KEYS).applyInArrow(find_edges, EDGE_SCHEMA)
