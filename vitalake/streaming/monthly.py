"""Provisional monthly death counts, updated incrementally as registrations arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from vitalake.functions.sql import fill_null
from vitalake.operators.relational import aggregate, project
from vitalake.session import overridden
from vitalake.sources.lake import Lake
from vitalake.staging.codebook import Codebook
from vitalake.staging.registry import label_deaths, parse_deaths
from vitalake.streaming.inbox import Inbox
from vitalake.vocabulary import NO_MONTH, NOT_APPLICABLE, UNKNOWN_ID

TABLE = "provisional.monthly_deaths"
STATE_PARTITIONS = 4


def aggregate_monthly_deaths(deaths: DataFrame, codebook: Codebook) -> DataFrame:
    """Count raw deaths, including duplicates, by month of death and department (batch or streaming)."""
    registrations_df = project(
        label_deaths(parse_deaths(deaths, codebook), codebook),
        "ingestion_ts",
        is_late="anio_registro > anio_ocurrencia",
        anio_ocurrencia=fill_null("anio_ocurrencia", UNKNOWN_ID),
        mes_ocurrencia_num=fill_null("mes_ocurrencia_num", NO_MONTH),
        dep_ocurrencia=fill_null("dep_ocurrencia", NOT_APPLICABLE),
    )
    return aggregate(
        registrations_df,
        "anio_ocurrencia",
        "mes_ocurrencia_num",
        "dep_ocurrencia",
        defunciones="count(*)",
        late_registrations="count_if(is_late)",
        last_ingestion_ts="max(ingestion_ts)",
    )


def start_monthly_deaths(
    lake: Lake, inbox: Inbox, codebook: Codebook
) -> StreamingQuery:
    """Start or resume the streaming query that updates ``provisional.monthly_deaths``.

    The state holds one row per month and department regardless of input volume, so each
    micro-batch overwrites the whole table, which makes replays idempotent.
    """

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        lake.replace(TABLE, batch_df)

    counts_df = aggregate_monthly_deaths(inbox.deaths(lake.spark), codebook)
    # The shuffle partition count is fixed at query start, and each batch writes one state file per partition.
    with overridden(
        lake.spark, {"spark.sql.shuffle.partitions": str(STATE_PARTITIONS)}
    ):
        return inbox.feed(lake, TABLE, counts_df, "complete", write_batch)
