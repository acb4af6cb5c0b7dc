"""Versioned table overwrites that leave the previous version intact if a write fails.

A table remains a plain directory of data files that any reader of its format can open. A metadata
file in the same directory, which those readers ignore, describes the version.
"""

import json
import uuid
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vitalake.session import partitioned_write, utc_now
from vitalake.sources.filesystem import exists, move, read_text, remove, write_text

_METADATA_FILE = "_edition.json"
_WRITE_OPTIONS = {
    "parquet": {
        # Hex hashes dominate row size and take twice as much space with the default codec.
        "compression": "zstd",
        # The default dictionary fits 15,000 hashes; past that, each duplicate is written and compressed again.
        "parquet.dictionary.page.size": str(8 * 1024 * 1024),
    },
    # The default implementation does a tree lookup for every string value.
    "orc": {"orc.dictionary.implementation": "hash"},
}


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one table overwrite. ``based_on`` identifies its inputs, if the writer provided them."""

    version: str
    row_count: int
    columns: dict
    partition_by: list[str]
    based_on: str | None

    @property
    def schema(self) -> StructType:
        """The table schema, available even if this version has no rows."""
        return StructType.fromJson(self.columns)


def get_write_options(file_format: str) -> dict[str, str]:
    """Return the writer options for a file format. Readers need no matching options."""
    return _WRITE_OPTIONS.get(file_format, {})


def read_table_version(spark: SparkSession, location: str) -> TableVersion | None:
    """Read a table's version metadata. Return None if the table is missing or was written externally."""
    metadata_json = read_text(spark, f"{location}/{_METADATA_FILE}")
    return TableVersion(**json.loads(metadata_json)) if metadata_json else None


def replace_table(
    df: DataFrame,
    location: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    based_on: str | None = None,
) -> TableVersion:
    """Overwrite the data and schema at ``location`` with ``df``. A failed write raises and changes nothing.

    The rows are first written to a draft directory and counted there. The previous version is then
    archived in the sibling ``_retired`` directory and the draft is moved into place. Archived versions
    are never deleted here, so they can be restored manually.
    """
    spark = df.sparkSession
    version = f"{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
    parent, _, name = location.rstrip("/").rpartition("/")
    draft_path, archive_path = (
        f"{parent}/{subdir}/{name}-{version}" for subdir in ("_drafts", "_retired")
    )
    try:
        with partitioned_write(spark) if partition_by else nullcontext():
            df.write.format(file_format).partitionBy(*partition_by).save(
                draft_path, **get_write_options(file_format)
            )
        draft_df = spark.read.load(draft_path, file_format, df.schema)
        metadata = TableVersion(
            version,
            draft_df.count(),
            draft_df.schema.jsonValue(),
            list(partition_by),
            based_on,
        )
        write_text(
            spark, f"{draft_path}/{_METADATA_FILE}", json.dumps(asdict(metadata))
        )
    except Exception:
        remove(spark, draft_path)
        raise

    if table_existed := exists(spark, location):
        move(spark, location, archive_path)
    try:
        move(spark, draft_path, location)
    except Exception:
        if table_existed:
            move(spark, archive_path, location)
        raise
    return metadata
