"""Pre-load schema validation and type inference for delivered CSV files."""

from pyspark.sql import DataFrame

from vitalake.functions.numbers import number, whole_number
from vitalake.functions.sql import literals
from vitalake.functions.text import slug
from vitalake.ingest.tables import registry_column_name
from vitalake.operators.relational import aggregate, with_columns, project
from vitalake.sources.csvfiles import header_names, records
from vitalake.sources.raw import REGISTRY_COLUMNS

# Ordered from narrowest to widest.
_CANDIDATE_TYPES = ("bigint", "double", "string")


def check_file_schemas(lines: DataFrame) -> DataFrame:
    """Report missing, extra and reordered columns per registry file. Column order never fails validation."""
    expected = f"array({literals(REGISTRY_COLUMNS)})"
    schema_diffs = project(
        header_names(lines, registry_column_name),
        "file_path",
        missing_columns=f"sort_array(array_except({expected}, names))",
        extra_columns=f"sort_array(array_except(array_remove(names, ''), {expected}))",
        in_order=f"array_intersect(names, {expected}) = array_intersect({expected}, names)",
    )
    return with_columns(
        schema_diffs,
        passed_strict="size(missing_columns) + size(extra_columns) = 0",
        passed_lenient="size(extra_columns) = 0",
    )


def infer_file_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each file, without sampling."""
    # With a non-outer posexplode, Spark would add a filter that splits every line a second time.
    fields = records(lines).selectExpr(
        "file_path", "posexplode_outer(fields) AS (col_no, field)"
    )
    type_rank = (
        f"CASE WHEN {whole_number('field', 'bigint')} IS NOT NULL THEN 0 "
        f"WHEN {number('field')} IS NOT NULL THEN 1 ELSE 2 END"
    )
    non_blank_fields = fields.filter("trim(field) <> ''")
    column_stats = aggregate(
        non_blank_fields,
        "file_path",
        "col_no",
        filled="count(*)",
        width=f"max({type_rank})",
    )
    explode_names_expr = "posexplode_outer(names) AS (col_no, column_name)"
    columns = header_names(lines, slug).selectExpr("file_path", explode_names_expr)
    return project(
        columns.join(column_stats, ["file_path", "col_no"], "left"),
        "file_path",
        "col_no",
        "column_name",
        filled="coalesce(filled, 0)",
        inferred_type=f"array({literals(_CANDIDATE_TYPES)})[coalesce(width, 2)]",
    )
