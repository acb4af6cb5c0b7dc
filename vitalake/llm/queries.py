"""Queries that run each corpus operator with production settings on a folder of Parquet tables."""

import os

from pyspark.sql import DataFrame, SparkSession

from vitalake.functions.sql import Sql
from vitalake.llm import mixing
from vitalake.llm.boilerplate import remove_boilerplate
from vitalake.llm.inner_product import quantize, top_inner_products
from vitalake.llm.language import fit_language_classifier, identify_language
from vitalake.llm.language_model import fit_language_model, score_texts
from vitalake.llm.minhash import LshForestSettings
from vitalake.llm.near_duplicates import find_near_duplicates
from vitalake.llm.packing import pack_chunks, tokenize_into_chunks
from vitalake.llm.personal_data import RULE_KINDS, detect_pii, train_tagger
from vitalake.llm.quality import COUNT_COLUMNS, fit_quality_model, score_quality
from vitalake.llm.sharding import assign_shards, assign_slots
from vitalake.operators.relational import with_columns, project
from vitalake.operators.sizing import materialize

SEQUENCE_TOKENS = 4096
EOS_TOKEN_ID = 2
TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def build_pii_report(docs: DataFrame, labelled_df: DataFrame) -> DataFrame:
    """Report each document's rule match counts by kind, a digest of those matches, and all spans as text."""

    def serialize_spans(spans: Sql) -> Sql:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    pii_df = detect_pii(docs.select("doc_id", "text"), train_tagger(labelled_df))
    return project(
        with_columns(pii_df, ruled="filter(spans, span -> span.by_rule)"),
        "doc_id",
        **{
            f"n_{kind}": f"bigint(size(filter(ruled, span -> span.kind = '{kind}')))"
            for kind in RULE_KINDS
        },
        base_sha256=f"sha2({serialize_spans('ruled')}, 256)",
        spans=serialize_spans("spans"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by inner product, with vectors quantized to 1/256."""
    vectors = quantize(
        read_table(spark, folder, "embeddings"), "vec_id", "embedding", scale=256
    )
    return top_inner_products(
        vectors.filter("id % 50 = 0"), vectors, k=5
    ).withColumnRenamed("id", "vec_id")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group using an 85% similarity threshold."""
    return find_near_duplicates(
        read_table(spark, folder, "documents"), LshForestSettings(percent=85)
    )


def plan_source_mix(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return per-source targets and per-document sampled word counts for a mix 1.5 times the corpus size.

    Source weights cycle through 3, 1, 2, and each source is capped at two epochs.
    """
    sizes_df = mixing.compute_document_sizes(docs)
    targets_df = mixing.compute_source_targets(
        sizes_df,
        mixing.assign_cyclic_weights(sizes_df, (3, 1, 2)),
        volume=1.5,
        max_epochs=2,
    )
    return targets_df, mixing.with_sampled_word_counts(
        sizes_df, mixing.schedule_mix(sizes_df, targets_df)
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count, along with its source's size and target."""
    targets_df, sampled_df = plan_source_mix(read_table(spark, folder, "documents"))
    return mixing.with_targets(sampled_df, targets_df).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into training sequences and return each chunk's position and token ID checksum.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks_df = tokenize_into_chunks(
        docs, tokenizer_path, end_id=EOS_TOKEN_ID, max_tokens=SEQUENCE_TOKENS
    )
    checksums_df = chunks_df.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
    )
    return pack_chunks(checksums_df, max_tokens=SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`pack_documents` on the whole corpus."""
    return pack_documents(read_table(spark, folder, "documents"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to slots in eight shards of similar byte size, co-locating identical texts."""
    sizes_df = project(
        read_table(spark, folder, "documents"),
        "doc_id",
        size="bigint(coalesce(octet_length(text), 0)) + 1",
        text_crc32="crc32(coalesce(text, ''))",
        content="unhex(sha2(text, 256))",
    )
    sharded_df = assign_shards(materialize(sizes_df), "content", "size", shards=8).drop(
        "content"
    )
    return assign_slots(sharded_df).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding 25% of documents out of training."""
    docs = _with_holdout_flag(
        read_table(spark, folder, "documents"), "lang", folds=4, fold=2
    )
    model = fit_language_classifier(docs.filter("NOT held_out"))
    return identify_language(docs.drop("lang"), model).drop("text")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability under a corpus language model, holding 10% out of training."""
    docs = _with_holdout_flag(read_table(spark, folder, "documents"), folds=10, fold=0)
    model = fit_language_model(docs.filter("NOT held_out"))
    scored_df = with_columns(
        score_texts(docs, model), train_tokens=f"{model.vocabulary.total}L"
    )
    return scored_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the quality labels and return each document's text statistics, filter flags and score."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored_df = score_quality(
        docs, fit_quality_model(docs, read_table(spark, folder, "labels"))
    )
    return scored_df.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "quality_score"
    )


def texts_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that recur across a site's documents, using ``source`` as the site key."""
    return remove_boilerplate(
        read_table(spark, folder, "documents").select("doc_id", "source", "text"),
        "source",
    )


def _with_holdout_flag(
    docs: DataFrame, *extra_cols: str, folds: int, fold: int
) -> DataFrame:
    return project(
        docs,
        "doc_id",
        "text",
        *extra_cols,
        held_out=f"crc32(string(doc_id)) % {folds} <=> {fold}",
    )
