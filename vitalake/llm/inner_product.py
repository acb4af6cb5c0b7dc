"""Exact maximum inner product search (MIPS) with upper-bound pruning.

All vectors are rotated onto the items' singular vectors, which preserves inner products and
concentrates most of their norm in the leading dimensions, the *head*. By Cauchy-Schwarz, a score is
at most the product of the two norms, and at most the heads' inner product plus the product of the
residual norms. Only pairs that pass both bounds are scored, in exact integer arithmetic.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.functions.sql import identifier
from vitalake.llm.batches import counts_to_group_ids, indices_within_groups
from vitalake.operators.relational import aggregate, with_columns, project
from vitalake.operators.sizing import materialize

# Tolerance for floating-point rounding in the bounds, relative to the product of the norms.
_TOLERANCE = 1e-9
_ROWS_PER_BATCH = 512
_SCORING_BATCH_SIZE = 1 << 20
_SQUARED_NORM = "aggregate(vector, 0D, (total, x) -> total + double(x) * x)"


@dataclass(frozen=True)
class SearchSettings:
    """Partitioning and pruning settings; none of them affects the result.

    Each task compares about ``block_queries`` queries with about ``block_items`` items. The
    ``longest`` items with the largest norms give every query an initial score lower bound.
    ``head_energy`` is the fraction of the items' total squared norm captured by the head.
    """

    block_items: int = 16_384
    block_queries: int = 4096
    longest: int = 2048
    head_energy: float = 0.8


class Rotation(NamedTuple):
    """Orthonormal axes as columns, by descending singular value, and the number of head dimensions."""

    axes: np.ndarray
    head: int


def quantize(rows: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """Return ``id`` and ``vector`` columns for search, quantizing each component ``x`` to ``floor(scale * x)``.

    Vectors that are null, or contain a null or non-finite component, are dropped.
    """
    vectors_df = project(
        rows, id=identifier(key), vector=f"CAST({identifier(vector)} AS array<double>)"
    )
    finite_df = vectors_df.filter("forall(vector, x -> abs(x) < double('Infinity'))")
    return with_columns(finite_df, vector=f"transform(vector, x -> floor({scale} * x))")


def top_inner_products(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return up to ``k`` top-scoring items per query as ``query_id``, ``rank``, ``id``, ``score``.

    Both inputs have an ``id`` and an integer ``vector``. Items with the query's own id are excluded,
    and ties are broken by the smaller id. Shorter vectors are zero-padded. Rows are deduplicated
    by id, keeping the smallest vector. Rows containing any null are dropped, as are vectors whose
    norm is so large that a score could overflow 64 bits. If either input is empty, so is the result.

    Queries and items are compared block by block, so neither input has to fit on one machine.
    """
    queries, items = _prepare_vectors(queries), _prepare_vectors(items)
    shapes = [
        aggregate(df, rows="count(*)", width="max(size(vector))").first()
        for df in (queries, items)
    ]
    num_query_blocks = max(1, math.ceil(shapes[0].rows / settings.block_queries))
    num_item_blocks = max(1, math.ceil(shapes[1].rows / settings.block_items))
    dim = max(shape.width or 1 for shape in shapes)
    rotation = _compute_principal_axes(items, dim, settings.head_energy)

    query_blocks_df = with_columns(
        _with_score_lower_bounds(queries, items, k, dim, settings.longest),
        query_block=f"pmod(xxhash64(id), {num_query_blocks})",
        item_block=f"explode(sequence(0L, {num_item_blocks - 1}))",
    )
    item_blocks_df = with_columns(
        items.select("id", "vector"),
        query_block=f"explode(sequence(0L, {num_query_blocks - 1}))",
        item_block=f"pmod(xxhash64(id), {num_item_blocks})",
    )

    def search_cogroup(query_block: pa.Table, item_block: pa.Table) -> pa.Table:
        return search_block(query_block, item_block, k, rotation)[0]

    block_keys = ("query_block", "item_block")
    cogrouped = query_blocks_df.groupBy(*block_keys).cogroup(
        item_blocks_df.groupBy(*block_keys)
    )
    candidates_df = cogrouped.applyInArrow(
        search_cogroup, "query_id long, id long, score long"
    )
    ranked_df = with_columns(
        candidates_df,
        rank="row_number() OVER (PARTITION BY query_id ORDER BY score DESC, id)",
    )
    return ranked_df.filter(f"rank <= {k}").select("query_id", "rank", "id", "score")


def search_block(
    queries: pa.Table, items: pa.Table, k: int, rotation: Rotation
) -> tuple[pa.Table, int]:
    """Return the block's top ``k`` items scoring at least each query's ``floor``, and the number of pairs scored."""
    query_vecs = _RotatedVectors(queries, rotation)
    item_vecs = _RotatedVectors(items, rotation)
    lower_bounds = queries["floor"].to_numpy().copy()
    num_scored = 0
    top_k = np.empty((3, 0), np.int64)
    norm_order = np.lexsort((item_vecs.ids, -item_vecs.lengths))
    for start in range(0, len(norm_order), _ROWS_PER_BATCH):
        item_batch = norm_order[start : start + _ROWS_PER_BATCH]
        norm_bounds = query_vecs.lengths * item_vecs.lengths[item_batch[0]]
        thresholds = lower_bounds - _TOLERANCE * norm_bounds
        active_queries = np.flatnonzero(norm_bounds >= thresholds)
        if not len(active_queries):
            break
        upper_bounds = query_vecs.heads[active_queries] @ item_vecs.heads[item_batch].T
        upper_bounds += np.outer(
            query_vecs.rests[active_queries], item_vecs.rests[item_batch]
        )
        rows, columns = np.nonzero(upper_bounds >= thresholds[active_queries, None])
        num_scored += len(rows)
        step = max(1, _SCORING_BATCH_SIZE // len(rotation.axes))
        for offset in range(0, len(rows), step):
            query = active_queries[rows[offset : offset + step]]
            item = item_batch[columns[offset : offset + step]]
            scores = np.einsum(
                "ij,ij->i", query_vecs.vectors[query], item_vecs.vectors[item]
            )
            mask = (scores >= thresholds[query]) & (
                query_vecs.ids[query] != item_vecs.ids[item]
            )
            top_k = _keep_top_k(
                np.hstack(
                    [top_k, np.stack([query, item_vecs.ids[item], scores])[:, mask]]
                ),
                k,
                lower_bounds,
            )
    return (
        pa.table(
            {"query_id": query_vecs.ids[top_k[0]], "id": top_k[1], "score": top_k[2]}
        ),
        num_scored,
    )


class _RotatedVectors:
    """Integer vectors with their norms, rotated head components and residual norms."""

    def __init__(self, rows: pa.Table, rotation: Rotation) -> None:
        self.ids = rows["id"].to_numpy()
        self.vectors = _to_matrix(rows["vector"].combine_chunks(), len(rotation.axes))
        rotated = self.vectors @ rotation.axes
        self.heads = rotated[:, : rotation.head]
        self.lengths = np.linalg.norm(rotated, axis=1)
        self.rests = np.linalg.norm(rotated[:, rotation.head :], axis=1)


def _keep_top_k(candidates: np.ndarray, k: int, lower_bounds: np.ndarray) -> np.ndarray:
    """Return each query's top ``k`` (query, id, score) columns and set its lower bound to the k-th score in place."""
    candidates = candidates[
        :, np.lexsort((candidates[1], -candidates[2], candidates[0]))
    ]
    ranks = indices_within_groups(np.bincount(candidates[0]))
    query, _, kth_score = candidates[:, ranks == k - 1]
    lower_bounds[query] = kth_score
    return candidates[:, ranks < k]


def _to_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[counts_to_group_ids(lengths), indices_within_groups(lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    typed_df = project(rows, id="bigint(id)", vector="CAST(vector AS array<long>)")
    valid_df = typed_df.filter(f"id IS NOT NULL AND {_SQUARED_NORM} < 9e18")
    return materialize(
        with_columns(
            aggregate(valid_df, "id", vector="min(vector)"), energy=_SQUARED_NORM
        )
    )


def _compute_principal_axes(items: DataFrame, dim: int, head_energy: float) -> Rotation:
    """Compute the items' right singular vectors from the sum of the per-partition Gram matrices."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dim, dim))
        for batch in batches:
            vectors = _to_matrix(batch["vector"], dim).astype(float)
            gram += vectors.T @ vectors
        cells = np.flatnonzero(gram)
        yield pa.record_batch({"cell": cells, "part": gram.flat[cells]})

    partial_grams_df = items.select("vector").mapInArrow(
        compute_partial_gram, "cell long, part double"
    )
    cells = aggregate(partial_grams_df, "cell", total="sum(part)").toArrow()
    gram = np.zeros((dim, dim))
    gram.flat[cells["cell"].to_numpy()] = cells["total"].to_numpy()
    axes, energies, _ = np.linalg.svd(gram, hermitian=True)
    return Rotation(
        axes,
        1 + int(np.searchsorted(np.cumsum(energies), head_energy * energies.sum())),
    )


def _with_score_lower_bounds(
    queries: DataFrame, items: DataFrame, k: int, dim: int, num_items: int
) -> DataFrame:
    """Add a ``floor`` column: a lower bound on each query's k-th best score, from the largest-norm items."""
    largest_norm_items = (
        items.orderBy(F.desc("energy"), "id")
        .limit(num_items)
        .select("vector")
        .toArrow()
    )
    item_matrix = _to_matrix(largest_norm_items["vector"].combine_chunks(), dim).astype(
        float
    )

    def compute_lower_bounds(query_matrix: np.ndarray) -> np.ndarray:
        if len(item_matrix) <= k:
            return np.full(len(query_matrix), -np.inf)
        # Use the (k + 1)-th best score, since one of these items may be the query itself.
        scores = np.partition(query_matrix @ item_matrix.T, -k - 1, axis=1)[:, -k - 1]
        return (
            scores
            - _TOLERANCE
            * np.linalg.norm(query_matrix, axis=1)
            * np.linalg.norm(item_matrix, axis=1).max()
        )

    @F.arrow_udf("double")
    def lower_bound_udf(vectors: pa.Array) -> pa.Array:
        batches = (
            vectors[offset : offset + _ROWS_PER_BATCH]
            for offset in range(0, len(vectors), _ROWS_PER_BATCH)
        )
        return pa.array(
            np.concatenate(
                [
                    compute_lower_bounds(_to_matrix(batch, dim).astype(float))
                    for batch in batches
                ]
            )
        )

    return queries.select("id", "vector", lower_bound_udf("vector").alias("floor"))
