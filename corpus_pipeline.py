"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the corpus directory.
All stages except the last preserve their input columns, including any extra ones. Every stage
accepts nulls, duplicate rows and empty input; its docstring describes how they are handled.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vitalake.llm.boilerplate import remove_boilerplate
from vitalake.llm.frames import pack_payload, unpack_payload
from vitalake.llm.mixing import resample_documents
from vitalake.llm.near_duplicates import drop_near_duplicates
from vitalake.llm.quality import fit_quality_model, score_quality
from vitalake.llm.queries import pack_documents, plan_source_mix, read_table
from vitalake.operators.sizing import materialize_with_cleanup


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rules or the tree model, including null and empty texts.

    Duplicate rows are kept or dropped together.
    """
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return unpack_payload(
        score_quality(pack_payload(docs, text="text"), model).filter("kept")
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur frequently within a source, and recompute ``n_chars``.

    A document is dropped only if removing lines leaves it with no words. Null texts and duplicate
    rows are kept.
    """
    cleaned_df = remove_boilerplate(
        pack_payload(docs, source="source", text="text"), "source"
    )
    retained_df = cleaned_df.filter(r"n_removed_lines = 0 OR text RLIKE '\\S'")
    recomputed_columns = (
        {"n_chars": "bigint(length(text))"} if "n_chars" in docs.columns else {}
    )
    return unpack_payload(retained_df, text="text", **recomputed_columns)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% similarity) and deduplicate identical rows.

    Rows with no words or a null id are not clustered and are kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so that each source meets its target share of words.

    A null source is treated as its own source, texts with no words are dropped, and duplicate input
    rows count once.
    """
    _, allocations_df = plan_source_mix(docs)
    return resample_documents(docs, allocations_df)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack the tokens into sequences.

    The ``copy`` column distinguishes duplicate rows, and a null text is treated as empty.
    """
    return pack_documents(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_of_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared checkpoint directory.
    """

    def apply_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        for _, stage in STAGES[:-1]:
            docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
        return STAGES[-1][1](spark, docs, sf_dir)

    return materialize_with_cleanup(spark, apply_stages)
