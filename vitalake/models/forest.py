"""Random forest regression on death counts, used to rank features by importance.

One-hot features need deep trees, and Spark ML scans all rows once per level of depth. Instead, trees
are assigned to batches (*groves*), and each task trains one batch to full depth. The forest is
stored as a table and cogrouped with blocks of rows for prediction.
"""

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from vitalake.functions.sql import null_unless, literals
from vitalake.models import trees
from vitalake.models.features import CATEGORICAL_FEATURES, FEATURE_KEY, NUMERIC_FEATURES
from vitalake.operators.ranking import top_k
from vitalake.operators.relational import (
    aggregate,
    with_columns,
    project,
    union_sources,
)

# Pickle the module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(trees)

_SPLIT_BUCKETS = 10_000
_ROWS_PER_BLOCK = 250_000
_FEATURE_KEY_SQL = ", ".join(FEATURE_KEY)


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for the random forest.

    Trees grow until no split leaves ``min_leaf_rows`` on both sides; smaller leaves overfit and
    lower the test R². Each grove samples about ``max_sample_rows`` training rows
    independently, or uses all of them if there are fewer.
    """

    trees: int = 200
    groves: int = 8
    min_leaf_rows: int = 5
    max_sample_rows: int = 500_000
    held_out_share: float = 0.2
    seed: int = 42


def split_train_test(features: DataFrame, settings: ForestSettings) -> DataFrame:
    """Flag test rows in ``es_prueba`` by hashing their key, so the split is independent of row order.

    If this would leave the training set empty, all rows are used for training.
    """
    bucket = f"pmod(xxhash64({_FEATURE_KEY_SQL}, {settings.seed}), {_SPLIT_BUCKETS})"
    is_test = f"{bucket} < {settings.held_out_share * _SPLIT_BUCKETS}"
    if features.where(f"NOT ({is_test})").isEmpty():
        is_test = "false"
    return project(features, *FEATURE_KEY, "defunciones", es_prueba=is_test)


def fit_forest(split_df: DataFrame, settings: ForestSettings) -> DataFrame:
    """Fit on the training rows from :func:`split_train_test`; return one row per tree, with its encoding."""
    train_df = split_df.where("NOT es_prueba")
    num_trees = settings.trees
    min_leaf_rows = settings.min_leaf_rows
    seed = settings.seed
    num_groves = min(settings.groves, num_trees)
    replicated_df = with_columns(
        train_df, grove=f"explode(sequence(0, {num_groves - 1}))"
    )
    is_sampled = f"pmod(xxhash64({seed}, grove, {_FEATURE_KEY_SQL}), {max(train_df.count(), 1)}) < {settings.max_sample_rows}"

    def fit_grove(sample: pa.Table) -> pa.Table:
        tree_ids = range(sample["grove"][0].as_py(), num_trees, num_groves)
        return trees.grow_trees(
            sample.select([*FEATURE_KEY, "defunciones"]),
            len(NUMERIC_FEATURES),
            tree_ids,
            min_leaf_rows,
            seed,
        )

    samples = (
        replicated_df.where(is_sampled)
        .repartitionById(num_groves, "grove")
        .groupBy("grove")
    )
    return with_columns(
        samples.applyInArrow(fit_grove, from_arrow_schema(trees.TREE_SCHEMA)),
        grove=f"tree % {num_groves}",
    )


def predict(forest: DataFrame, df: DataFrame) -> DataFrame:
    """Add the forest's prediction to feature rows as ``prediccion``; null if the forest has no trees.

    Categories unseen in training are encoded as all zeros.
    """
    num_groves, num_trees = aggregate(
        forest, groves="coalesce(max(grove) + 1, 1)", count="count(*)"
    ).first()
    num_blocks = max(1, math.ceil(df.count() / _ROWS_PER_BLOCK))
    keys = with_columns(
        df.select(*FEATURE_KEY).distinct(),
        block=f"int(pmod(xxhash64({_FEATURE_KEY_SQL}), {num_blocks}))",
    )
    replicated_keys = project(
        keys,
        *FEATURE_KEY,
        task=f"explode(sequence(block * {num_groves}, block * {num_groves} + {num_groves - 1}))",
    )
    replicated_trees = with_columns(
        forest,
        task=f"explode(sequence(grove, {num_blocks * num_groves - 1}, {num_groves}))",
    )

    def predict_block(block: pa.Table, grove: pa.Table) -> pa.Table:
        features = block.select(FEATURE_KEY)
        sums = (
            trees.sum_tree_predictions(grove, features)
            if len(grove)
            else [None] * len(block)
        )
        return features.append_column("part", pa.array(sums, pa.float64()))

    grouped_keys, grouped_trees = (
        side.repartitionById(num_blocks * num_groves, "task").groupBy("task")
        for side in (replicated_keys, replicated_trees)
    )
    schema = project(keys, *FEATURE_KEY, part="double(NULL)").schema
    partial_sums = grouped_keys.cogroup(grouped_trees).applyInArrow(
        predict_block, schema
    )
    predictions = aggregate(
        partial_sums, *FEATURE_KEY, prediccion=f"try_divide(sum(part), {num_trees})"
    )
    return project(
        df.join(predictions, list(FEATURE_KEY), "left"), *df.columns, "prediccion"
    )


def compute_test_r2(predictions: DataFrame) -> float | None:
    """Return R² on the test set, or None if its target has no variance."""
    r2 = "1 - avg(pow(defunciones - prediccion, 2)) / var_pop(defunciones)"
    scores = aggregate(
        predictions.where("es_prueba"),
        r2=null_unless(r2, "min(defunciones) < max(defunciones)"),
    )
    return scores.first().r2


def compute_feature_importance(
    forest: DataFrame, features: DataFrame, k: int = 20
) -> DataFrame:
    """Return the top ``k`` features by their share of the forest's reduction in squared error."""
    repeat_name = "(name, levels) -> array_repeat(name, size(levels))"
    numeric_names = (
        f"zip_with(array({literals(NUMERIC_FEATURES)}), numbers, {repeat_name})"
    )
    append_level = (
        "(name, levels) -> transform(levels, level -> concat(name, '_', level))"
    )
    one_hot_names = (
        f"zip_with(array({literals(CATEGORICAL_FEATURES)}), categories, {append_level})"
    )
    gains = forest.selectExpr(
        f"inline(arrays_zip(flatten(concat({numeric_names}, {one_hot_names})), gains)) AS (factor, gain)"
    )
    category_levels = features.unpivot([], list(CATEGORICAL_FEATURES), "name", "level")
    all_gains = union_sources(
        [gains, project(category_levels, factor="concat(name, '_', level)", gain="0D")]
    )
    total_gain = aggregate(gains, whole="sum(gain)").scalar()
    feature_gains = aggregate(all_gains, "factor", gain="sum(gain)").withColumn(
        "whole", total_gain
    )
    importances = project(
        feature_gains, "factor", importancia="coalesce(try_divide(gain, whole), 0)"
    )
    return project(
        top_k(importances, "factor", "importancia", k),
        "posicion",
        "factor",
        "importancia",
    )
