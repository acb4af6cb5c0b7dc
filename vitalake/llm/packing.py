"""First-fit decreasing bin packing of tokenized documents into training sequences."""

import math
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from vitalake.llm.batches import (
    counts_to_offsets,
    counts_to_group_ids,
    slice_by_size,
    indices_within_groups,
)
from vitalake.llm.frames import (
    TEXT_BATCH_BYTES,
    pack_payload,
    configure_arrow_batch_size,
    unpack_payload,
)
from vitalake.llm.tokenizing import ID_BYTES, pack_ids, build_text_encoder
from vitalake.llm.trees import TournamentTree
from vitalake.operators.relational import aggregate, with_columns, project
from vitalake.operators.sizing import materialize


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_path: str, *, end_id: int, max_tokens: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into chunks of at most ``max_tokens``.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian unsigned
    32-bit integers). Documents that fit in one sequence are never split. Null or empty text yields
    only ``end_id``, null ids stay null, and duplicate rows produce duplicate chunks. Invalid UTF-8
    is replaced with U+FFFD. The tokenizer file is only needed on the submitting machine.
    """
    tokenizer_definition = Path(tokenizer_path).read_text(encoding="utf-8")
    end_bytes = pack_ids([end_id])

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in batches:
            encode = encode or build_text_encoder(tokenizer_definition)
            for batch_slice in slice_by_size(
                pc.binary_length(batch["text"]).to_numpy(), TEXT_BATCH_BYTES
            ):
                encoded = pc.binary_join_element_wise(
                    encode(batch["text"][batch_slice]), end_bytes, b""
                )
                yield _split_into_chunks(
                    batch["doc_id"][batch_slice], encoded, max_tokens
                )

    configure_arrow_batch_size(docs.sparkSession)
    texts = project(
        docs,
        doc_id="bigint(doc_id)",
        text="make_valid_utf8(coalesce(string(text), ''))",
    )
    return texts.mapInArrow(
        tokenize, "doc_id long, start long, length long, doc_tokens long, ids binary"
    )


def pack_chunks(
    chunks: DataFrame, *, max_tokens: int, group_pieces: int = 2048, seed: int = 0
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` with no gaps; other columns pass through.

    Chunks are hash-partitioned into groups of about ``group_pieces``, which bounds task memory and
    shuffles the documents. Each group is packed independently, placing the longest chunk first into
    the first sequence with enough capacity. Sequence ids are unique but not consecutive.

    Duplicate chunks are all packed, numbered in ``copy`` and hashed independently. The hash also
    breaks ties in length, so the result is deterministic. Empty input produces no sequences.
    """
    chunk_counts = materialize(
        aggregate(
            pack_payload(chunks, length="length"),
            "payload",
            "length",
            copies="count(*)",
        )
    )
    total_chunks = (
        aggregate(chunk_counts, total="coalesce(sum(copies), 1)").first().total
    )
    copies = project(
        chunk_counts, "payload", "length", copy="explode(sequence(0, copies - 1))"
    )
    hashed = with_columns(copies, draw=f"xxhash64({seed}, payload, copy)")
    bucketed = with_columns(
        hashed, lot=f"pmod(draw, {math.ceil(total_chunks / group_pieces)})"
    )

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("draw", "ascending")])
        tree = TournamentTree(len(group), max_tokens)
        sequence_indices, offsets = np.array(
            [tree.place(length) for length in group["length"].to_pylist()]
        ).T
        assignments = {
            "sequence_id": (group["lot"].to_numpy() << 32) + sequence_indices,
            "offset": offsets,
        }
        return pa.table(
            {"payload": group["payload"], "copy": group["copy"]} | assignments
        )

    schema = project(
        bucketed, "payload", "copy", sequence_id="draw", offset="draw"
    ).schema
    packed = bucketed.groupBy("lot").applyInArrow(pack_group, schema)
    return unpack_payload(
        packed, sequence_id="sequence_id", offset="offset", copy="copy"
    )


def assemble_sequences(packed: DataFrame, *, max_tokens: int, pad_id: int) -> DataFrame:
    """Return one row per sequence with ``ids`` padded to ``max_tokens``, ``n_tokens`` and chunk ``offsets``.

    Sequences whose length is a power of two are left unpadded, to be batched with others of the same length.
    """
    sorted_chunks = "array_sort(collect_list(struct(offset, ids)))"
    sequences = aggregate(
        packed, "sequence_id", n_tokens="sum(length)", parts=sorted_chunks
    )
    ids = "aggregate(parts.ids, X'', (so_far, piece) -> concat(so_far, piece))"
    byte_length = (
        f"int({ID_BYTES} * if(bit_count(n_tokens) = 1, n_tokens, {max_tokens}))"
    )
    padded_ids = f"rpad({ids}, {byte_length}, X'{pack_ids([pad_id]).hex()}')"
    return project(
        sequences, "sequence_id", "n_tokens", offsets="parts.offset", ids=padded_ids
    )


def _split_into_chunks(
    doc_ids: pa.Array, encoded: pa.BinaryArray, max_tokens: int
) -> pa.RecordBatch:
    """Split ``encoded`` into zero-copy chunks by reusing its data buffer with new offsets."""
    token_counts = pc.binary_length(encoded).to_numpy().astype(np.int64) // ID_BYTES
    chunk_counts = -(-token_counts // max_tokens)
    doc_indices = counts_to_group_ids(chunk_counts)
    starts = indices_within_groups(chunk_counts) * max_tokens
    lengths = np.minimum(token_counts[doc_indices] - starts, max_tokens)
    offsets = pa.py_buffer(counts_to_offsets(lengths * ID_BYTES).astype(np.int32))
    ids = pa.Array.from_buffers(
        pa.binary(), len(doc_indices), [None, offsets, encoded.buffers()[2]]
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": token_counts[doc_indices],
            "ids": ids,
        }
    )
