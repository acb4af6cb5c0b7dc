"""Tests that rows are repartitioned by source file only when they are not already colocated."""

from tests.support import (
    assert_same_rows,
    force_large_data_plans,
    rows,
    get_shuffle_partitionings,
)
from vitalake.sources.partitioning import colocate_by_file


def test_colocated_rows_are_not_shuffled(spark):
    assert not get_shuffle_partitionings(
        colocate_by_file(
            spark.range(0, 400, 1, 4).selectExpr(
                "id", "string(id DIV 4) AS source_file"
            )
        )
    )


def test_scattered_files_are_colocated_in_about_one_partition_each(spark):
    scattered_df = spark.range(0, 400, 1, 4).selectExpr(
        "id", "string(id % 100) AS source_file"
    )

    with force_large_data_plans(spark):
        actual_rows = rows(colocate_by_file(scattered_df), "*", "spark_partition_id()")

    assert_same_rows([row[:2] for row in actual_rows], rows(scattered_df))
    assert (
        len({row[1:] for row in actual_rows})
        < 100 + spark.sparkContext.defaultParallelism
    )
