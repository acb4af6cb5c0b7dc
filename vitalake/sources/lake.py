"""Data lake tables, organized in layers under one root directory and registered in the Spark catalog."""

import logging
import uuid
from collections.abc import Callable, Iterable, Sequence
from contextlib import nullcontext
from functools import wraps
from typing import Concatenate

from pyspark.sql import DataFrame, SparkSession

from vitalake.functions.sql import identifier, literal
from vitalake.operators.schema import Schema, check_schema
from vitalake.session import (
    map_concurrently,
    partitioned_write,
    configure_session,
    new_scratch_path,
    scratch_scope,
)
from vitalake.sources.editions import (
    TableVersion,
    replace_table,
    read_table_version,
    get_write_options,
)
from vitalake.sources.filesystem import exists, qualify_path
from vitalake.sources.raw import RawTables

log = logging.getLogger(__name__)

_EXPORT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}
_MAX_LOGGED_FINDINGS = 10


class MissingTableError(LookupError):
    """Raised when a required table has not been written by an upstream job."""


class Lake:
    """Tables named ``layer.table``, such as ``stage.registry``.

    A table lies in ``<root>/<layer>/<table>.<format>`` and appears in the catalog as
    ``<name>_<layer>.<table>``. The folders are the truth, so a new session can carry on from
    them without a persistent catalog. ``file_format`` is any of Spark's that keeps types, such as
    ``"parquet"`` or ``"orc"``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str = "vitalake",
        file_format: str = "parquet",
    ) -> None:
        self.spark = configure_session(spark)
        self.root = qualify_path(spark, str(root))
        self.name = name
        self.file_format = file_format
        self._layers: set[str] = set()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in shared scratch space, for runs that need no persistent output."""
        return cls(
            spark, new_scratch_path(spark, "lake"), f"scratch_{uuid.uuid4().hex[:12]}"
        )

    @property
    def raw(self) -> RawTables:
        """The raw layer, used as input for staging."""
        return RawTables(self.spark, f"{self.root}/raw", self.file_format)

    def path(self, table: str) -> str:
        """Return the storage path of a table."""
        return f"{self.root}/{table.replace('.', '/')}.{self.file_format}"

    def edition(self, table: str) -> TableVersion | None:
        """Return the version metadata of a table's last full overwrite, including its row count."""
        return read_table_version(self.spark, self.path(table))

    def __contains__(self, table: str) -> bool:
        return exists(self.spark, self.path(table))

    def __getitem__(self, table: str) -> DataFrame:
        """Read a table."""
        return self._read(table, [self.path(table)])

    def get(self, table: str) -> DataFrame | None:
        """Read a table, or return None if it does not exist."""
        return self[table] if table in self else None

    def partitions(
        self, table: str, column: str, values: Iterable[int]
    ) -> DataFrame | None:
        """Read the given top-level partitions without listing the others. Return None if none exist."""
        partition_paths = (f"{self.path(table)}/{column}={value}" for value in values)
        existing_paths = [path for path in partition_paths if exists(self.spark, path)]
        return self._read(table, existing_paths) if existing_paths else None

    def replace(
        self,
        table: str,
        df: DataFrame,
        *,
        declared: Schema | None = None,
        partition_by: Sequence[str] = (),
        based_on: str | None = None,
    ) -> DataFrame:
        """Overwrite a table's data and schema, and return the stored table. A failed write changes nothing.

        Mismatches with the ``declared`` schema, excluding partition columns, are logged as warnings and
        do not fail the write.
        """
        if (
            declared
            and not (
                schema_report := check_schema(df.drop(*partition_by), declared)
            ).passed()
        ):
            log.warning("%s departs from its declared schema: %s", table, schema_report)
        metadata = replace_table(
            df, self.path(table), self.file_format, partition_by, based_on
        )
        log.info("%s now holds %d rows", table, metadata.row_count)
        self._withdraw(table)
        self._register(table, metadata)
        return self.spark.read.load(self.path(table), self.file_format, metadata.schema)

    def replace_partitions(
        self, table: str, df: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Dynamically overwrite the partitions present in ``df`` without modifying or listing the others.

        The table is dropped from the catalog until :meth:`publish` is called again.
        """
        self._extend(table, df, partition_by, "overwrite")

    def append(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append rows to a table, creating it if needed. The rows become visible when the job commits.

        A partitioned table is dropped from the catalog until :meth:`publish` is called again.
        """
        self._extend(table, df, partition_by, "append")
        if not partition_by:
            self.publish(table)

    def report(self, name: str, findings_df: DataFrame) -> DataFrame:
        """Write all findings of a data quality check to ``audit.<name>`` and log a sample as a warning."""
        audit_df = self.replace(f"audit.{name}", findings_df)
        if sample_rows := audit_df.take(_MAX_LOGGED_FINDINGS):
            log.warning(
                "audit.%s has findings, such as %s",
                name,
                [tuple(row) for row in sample_rows],
            )
        return audit_df

    def export(
        self, table: str, formats: Sequence[str] = ("parquet",)
    ) -> dict[str, str]:
        """Export a table to ``<root>/exports`` for use outside Spark and return the paths keyed by format."""

        def write_export(file_format: str) -> str:
            export_path = f"{self.root}/exports/{table.replace('.', '/')}.{file_format}"
            writer = (
                self[table]
                .write.mode("overwrite")
                .options(**_EXPORT_OPTIONS[file_format])
            )
            writer.format(file_format).save(export_path)
            return export_path

        return map_concurrently(self.spark, write_export, formats)

    def publish(self, table: str) -> str:
        """Register a stored table in the catalog if needed and return its catalog name."""
        name = self._catalog_name(table)
        if not self.spark.catalog.tableExists(name):
            self._register(table, self.edition(table))
        return name

    def publish_view(self, view: str, query: str) -> DataFrame:
        """Create or replace a catalog view, named ``layer.view``, over published tables."""
        name = self._catalog_name(view)
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
        return self.spark.table(name)

    def _read(self, table: str, paths: list[str]) -> DataFrame:
        metadata = self.edition(table)
        if metadata is None and table not in self:
            raise MissingTableError(f"{table} is not stored in {self.root}")
        return self.spark.read.load(
            paths,
            self.file_format,
            metadata and metadata.schema,
            basePath=self.path(table),
        )

    def _extend(
        self, table: str, df: DataFrame, partition_by: Sequence[str], mode: str
    ) -> None:
        if table not in self:
            replace_table(df, self.path(table), self.file_format, partition_by)
        else:
            writer = df.write.options(
                partitionOverwriteMode="dynamic", **get_write_options(self.file_format)
            )
            with partitioned_write(df.sparkSession) if partition_by else nullcontext():
                writer.save(
                    self.path(table), self.file_format, mode, list(partition_by)
                )
        self._withdraw(table)

    def _register(self, table: str, metadata: TableVersion | None) -> None:
        name = self._catalog_name(table)
        catalog = self.spark.catalog
        if metadata is None:
            catalog.createTable(name, self.path(table), self.file_format)
            partitioned = any(
                column.isPartition for column in catalog.listColumns(name)
            )
        else:
            partitioned = ", ".join(map(identifier, metadata.partition_by))
            self.spark.sql(
                f"CREATE TABLE {name} ({metadata.schema.toDDL()}) USING {self.file_format} "
                f"{partitioned and f'PARTITIONED BY ({partitioned})'} LOCATION {literal(self.path(table))}"
            )
        if partitioned:
            catalog.recoverPartitions(name)

    def _withdraw(self, table: str) -> None:
        """Drop a table from the catalog. The table is external, so its data files are kept."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self._catalog_name(table)}")

    def _catalog_name(self, table: str) -> str:
        layer = table.partition(".")[0]
        if layer not in self._layers:
            location = literal(f"{self.root}/{layer}")
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self.name}_{layer} LOCATION {location}"
            )
            self._layers.add(layer)
        return f"{self.name}_{table}"


def lake_job[**P, R](
    job: Callable[Concatenate[Lake, P], R],
) -> Callable[Concatenate[Lake, P], R]:
    """Decorate a job to delete its scratch tables on exit. The job must write all results to the lake."""

    @wraps(job)
    def wrapper(lake: Lake, *args: P.args, **kwargs: P.kwargs) -> R:
        with scratch_scope(lake.spark):
            return job(lake, *args, **kwargs)

    return wrapper
