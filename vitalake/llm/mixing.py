"""Weighted source mixing, interleaved so that any contiguous range approximates the target weights."""

from pyspark.sql import DataFrame

from vitalake.functions.sql import literal, literals
from vitalake.llm.frames import (
    pack_payload,
    hash_range_bucket,
    join_intervals,
    join_broadcast_or_salted,
    unpack_payload,
    with_exclusive_cumsum,
)
from vitalake.operators.ordering import assign_surrogate_key
from vitalake.operators.relational import aggregate, with_columns, project
from vitalake.operators.sizing import is_small, materialize

# A non-null join key shared only by duplicate rows.
_DOCUMENT_KEY = "named_struct('doc_id', doc_id, 'digest', xxhash64(source, text))"
_STREAM_ID = "xxhash64(source)"
_SLOTS_PER_CHUNK = 1 << 16


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return one row per document with its ``key``, ``doc_id``, ``source`` and ``size`` in words.

    Null text has zero words. Rows are deduplicated on id, source and text.
    """
    word_count = r"bigint(coalesce(regexp_count(text, '[^\\x20\\x09-\\x0D]+'), 0))"
    return materialize(
        project(
            docs, "doc_id", key=_DOCUMENT_KEY, source="string(source)", size=word_count
        ).distinct()
    )


def assign_cyclic_weights(
    doc_sizes: DataFrame, weights: tuple[float, ...]
) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    sources = project(doc_sizes, "source", last="source IS NULL").distinct()
    numbered = assign_surrogate_key(sources, "turn", ["last", "source"])
    return project(
        numbered,
        "source",
        weight=f"array({literals(weights)})[(turn - 1) % {len(weights)}]",
    )


def compute_source_targets(
    doc_sizes: DataFrame,
    weights: DataFrame,
    *,
    volume: float = 1.0,
    max_epochs: float = 1.0,
) -> DataFrame:
    """Allocate a budget of ``volume`` times the total word count across sources.

    Returns ``source``, ``documents``, ``source_size`` and ``target``. Each target is capped at
    ``max_epochs`` times the source size, and the excess is redistributed by ``weight``. Null is a
    valid source. Sources without a positive weight get a zero target, and duplicate weights are summed.
    """
    size_rows = project(
        doc_sizes, "source", documents="1L", source_size="size", weight="0D"
    )
    weight_rows = project(
        weights,
        "source",
        documents="0L",
        source_size="0L",
        weight="greatest(double(weight), 0D)",
    )
    sums = {
        column: f"sum({column})" for column in ("documents", "source_size", "weight")
    }
    sources = materialize(
        aggregate(size_rows.unionByName(weight_rows), "source", **sums)
    )
    cap = f"source_size * double({max_epochs})"

    # Water-filling: redistribute the remaining budget among uncapped sources until no more reach their cap.
    scale = 0.0
    while True:
        is_capped = f"weight * {literal(scale)} >= {cap}"
        remaining_budget = (
            f"double({volume}) * sum(source_size) - sum(if({is_capped}, {cap}, 0))"
        )
        next_scale = (
            aggregate(
                sources,
                level=f"try_divide({remaining_budget}, sum(if({is_capped}, 0, weight)))",
            )
            .first()
            .level
        )
        if next_scale is None or next_scale <= scale:
            return with_columns(
                sources, target=f"least({cap}, weight * {literal(scale)})"
            ).drop("weight")
        scale = next_scale


def with_targets(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Join source statistics and targets to documents on ``stream``, a non-null hash of the source."""
    stream_targets = with_columns(targets, stream=_STREAM_ID).drop("source")
    return join_broadcast_or_salted(
        with_columns(doc_sizes, stream=_STREAM_ID),
        stream_targets,
        "stream",
        rows_per_key="documents",
        spread="key",
    )


def schedule_mix(
    doc_sizes: DataFrame, targets: DataFrame, *, block_words: int = 2048, seed: int = 0
) -> DataFrame:
    """Return the mix as document spans, each with a ``start``, a ``length`` in words and an ``epoch``.

    Each source's documents are reshuffled every epoch, concatenated up to the rounded target and
    split into blocks of ``block_words``. A source's n-th block goes to its n-th slot from
    :func:`assign_source_slots`. Sort by ``slot`` and then ``offset`` to get the training order.

    Documents with no words are excluded, and empty input returns an empty mix. The result is
    deterministic for the given rows and ``seed``, regardless of row order or partitioning.
    """
    target_words = "bigint(round(target))"
    slots = assign_source_slots(
        project(
            targets,
            stream=_STREAM_ID,
            blocks=f"({target_words} + {block_words - 1}) DIV {block_words}",
        )
    )

    eligible_docs = with_columns(
        with_targets(doc_sizes, targets), words=target_words
    ).filter("size > 0 AND words > 0")
    doc_epochs = with_columns(
        eligible_docs, epoch="explode(sequence(0, (words - 1) DIV source_size))"
    )
    positioned = with_exclusive_cumsum(
        with_columns(doc_epochs, draw=f"xxhash64({seed}, epoch, key)"),
        "position",
        "size",
        within="stream",
        chunk=f"struct(epoch, {hash_range_bucket('draw')})",
        order="draw, key",
    )
    sampled = with_columns(
        positioned.filter("position < words"), stop="least(position + size, words)"
    )
    spans = with_columns(
        sampled,
        block=f"explode(sequence(position DIV {block_words}, (stop - 1) DIV {block_words}))",
    )
    span_start = f"greatest(position, block * {block_words})"
    return project(
        spans.join(slots, ["stream", "block"]),
        *("slot", "source", "key", "doc_id", "epoch"),
        offset=f"{span_start} - block * {block_words}",
        start=f"{span_start} - position",
        length=f"least(stop, (block + 1) * {block_words}) - {span_start}",
    )


def assign_source_slots(streams: DataFrame) -> DataFrame:
    """Assign each stream's ``blocks`` to evenly spaced slots, returning ``slot``, ``stream`` and ``block``.

    Cumulative block counts define one interval per stream. Each slot goes to the stream whose interval
    contains its van der Corput point (the bit-reversed slot number). Bit reversal permutes a
    power-of-two range, so all counts are exact. Slots whose points fall past the last interval are unused.
    """
    offsets = with_columns(
        streams.coalesce(1) if is_small(streams) else streams, line="0"
    )
    offsets = with_exclusive_cumsum(
        offsets,
        "low",
        "blocks",
        within="line",
        chunk=hash_range_bucket("stream"),
        order="stream",
    )
    intervals = materialize(project(offsets, "stream", "low", high="low + blocks"))
    n_bits = max(
        1,
        (
            aggregate(intervals, total="coalesce(max(high), 1)").first().total - 1
        ).bit_length(),
    )
    reversed_bits = f"bigint(conv(reverse(lpad(bin(id), {n_bits}, '0')), 2, 10))"
    points = project(
        streams.sparkSession.range(1 << n_bits), slot="id", point=reversed_bits
    )
    slots = join_intervals(points, intervals, "point").drop("point")
    return with_exclusive_cumsum(
        slots,
        "block",
        "1",
        within="stream",
        chunk=f"slot DIV {_SLOTS_PER_CHUNK}",
        order="slot",
    )


def with_sampled_word_counts(doc_sizes: DataFrame, mix: DataFrame) -> DataFrame:
    """Add ``taken``, the number of words sampled from each document, including repeats."""
    totals = aggregate(mix, "key", taken="sum(length)")
    return doc_sizes.join(totals, "key", "left").fillna({"taken": 0})


def resample_documents(docs: DataFrame, sampled_counts: DataFrame) -> DataFrame:
    """Resample whole rows of ``docs`` according to the counts from :func:`with_sampled_word_counts`.

    Each source has at most one partially sampled document; its copy count is rounded to the nearest integer.
    """
    copy_counts = project(
        sampled_counts.filter("taken > 0"), "key", copies="int(round(taken / size))"
    )
    joined = (
        pack_payload(docs, key=_DOCUMENT_KEY)
        .dropDuplicates(["key"])
        .join(copy_counts, "key")
    )
    return unpack_payload(
        project(joined, "payload", copy="explode(array_repeat(0, copies))")
    )
