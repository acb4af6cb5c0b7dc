"""Exact round-trip tests for tokenization and sequence packing."""

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, generate_text
from tests.llm.test_batches import fast_settings
from tests.support import make_df, rows
from vitalake.llm.packing import assemble_sequences, pack_chunks, tokenize_into_chunks
from vitalake.llm.queries import (
    TOKENIZER_FILE,
    pack_documents,
    packed_sequences,
    read_table,
)
from vitalake.llm.tokenizing import pack_ids, build_text_encoder
from vitalake.llm.trees import TournamentTree

FRAGMENTS = [
    "Wo",
    "rd",
    "É",
    "ß",
    "İ",
    "Σ",
    "́",
    "̸",
    "'s",
    "'",
    "12",
    ".",
    "<",
    "中",
    "😀",
    "<|endoftext|>",
]
SPACES = [" ", "\n", "\x0b", "\x1c", "\x85", " ", "\x00"]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS + SPACES) | st.text(max_size=3), max_size=30
).map("".join)


def tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def first_fit(sizes, capacity):
    bins, placements = [], []
    for size in sizes:
        bin_index = next(
            (i for i, used in enumerate(bins) if used + size <= capacity), len(bins)
        )
        bins += [0] * (bin_index == len(bins))
        placements.append((bin_index, bins[bin_index]))
        bins[bin_index] += size
    return placements


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer_json = Path(tokenizer_path(name)).read_text(encoding="utf-8")
    encode = build_text_encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @fast_settings
    @given(st.lists(TEXTS, max_size=8))
    def check_ids_match(texts):
        expected_ids = [
            pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)
            for text in texts
        ]
        assert encode(pa.array(texts, pa.string())).to_pylist() == expected_ids

    check_ids_match()


def test_encoder_handles_cache_eviction_mid_text(monkeypatch, ids_of):
    monkeypatch.setattr("vitalake.llm.tokenizing._REMEMBERED_STEMS", 3)
    text = f"{generate_text(0)} {'long' * 20}, {generate_text(0).upper()}"

    (ids,) = build_text_encoder(Path(tokenizer_path()).read_text(encoding="utf-8"))(
        pa.array([text])
    ).to_pylist()

    assert ids == pack_ids(ids_of(text)[:-1])


def test_invalid_utf8_is_decoded_as_replacement_character(spark, ids_of):
    # Synthetic text containing an invalid UTF-8 byte.
    docs = spark.sql("SELECT 1L AS doc_id, string(X'6162FF2063') AS text")
    chunks_df = tokenize_into_chunks(docs, tokenizer_path(), end_id=2, max_tokens=500)
    assert rows(chunks_df, "ids") == [(pack_ids(ids_of("ab\ufffd c")),)]


@fast_settings
@given(st.lists(st.integers(1, 20), max_size=60))
def test_tournament_tree_matches_first_fit(sizes):
    tree = TournamentTree(len(sizes), 20)
    assert [tree.place(size) for size in sizes] == first_fit(sizes, 20)


def test_groups_are_packed_first_fit_decreasing_regardless_of_partitioning(spark):
    lengths = random.Random(0).choices(range(1, 101), k=400)
    chunks_df = make_df(
        spark,
        doc_id=[*range(400), *[0] * 200],
        length=[*lengths, *lengths[:1] * 200],
        draw=["extra"] * 600,
    )

    packed_rows, repartitioned_rows = (
        sorted(
            rows(
                pack_chunks(df, max_tokens=100, group_pieces=100),
                "sequence_id",
                "offset",
                "length",
                "doc_id",
            )
        )
        for df in (chunks_df, chunks_df.repartition(3))
    )

    groups = defaultdict(list)
    for sequence_id, offset, length, _ in packed_rows:
        groups[sequence_id >> 32].append((sequence_id % 2**32, offset, length))
    assert (
        packed_rows == repartitioned_rows
        and len(packed_rows) == 600
        and max(map(len, groups.values())) < 140
    )
    for group in groups.values():
        sizes = sorted((length for *_, length in group), reverse=True)
        assert group == sorted(
            (*placement, size)
            for placement, size in zip(first_fit(sizes, 100), sizes, strict=True)
        )


def test_query_packs_every_token_once_with_little_padding(spark, data_dir, ids_of):
    ids_by_doc = {
        doc_id: ids_of(text)
        for doc_id, text in rows(
            read_table(spark, data_dir, "documents"), "doc_id", "text"
        )
    }

    chunks = rows(packed_sequences(spark, data_dir).drop("copy"))

    tokens_per_doc = Counter()
    tokens_per_sequence = Counter()
    for doc_id, start, length, checksum, doc_tokens, _, _ in sorted(chunks):
        assert (start, doc_tokens) == (tokens_per_doc[doc_id], len(ids_by_doc[doc_id]))
        assert checksum == zlib.crc32(
            np.array(ids_by_doc[doc_id][start : start + length], "<u4").tobytes()
        )
        tokens_per_doc[doc_id] += length
    for _, _, length, _, _, sequence_id, offset in sorted(
        chunks, key=lambda chunk: chunk[-1]
    ):
        assert offset == tokens_per_sequence[sequence_id]
        tokens_per_sequence[sequence_id] += length
    assert tokens_per_doc == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert (
        max(tokens_per_sequence.values()) <= 4096
        and len(tokens_per_sequence) <= 1.01 * tokens_per_sequence.total() / 4096 + 1
    )


def test_edge_case_rows_round_trip_through_assembled_sequences(odd_docs, ids_of):
    packed_df = pack_chunks(
        tokenize_into_chunks(odd_docs, tokenizer_path(), end_id=2, max_tokens=500),
        max_tokens=500,
    )

    assembled_rows = rows(
        assemble_sequences(packed_df, max_tokens=500, pad_id=7),
        "sequence_id",
        "ids",
        "n_tokens",
    )

    sequences = {
        sequence_id: np.frombuffer(ids, "<u4").tolist()
        for sequence_id, ids, _ in assembled_rows
    }
    reconstructed_ids = defaultdict(list)
    chunks = rows(
        packed_df, "start", "doc_id", "copy", "sequence_id", "offset", "length"
    )
    for _, doc_id, copy, sequence_id, offset, length in sorted(
        chunks, key=lambda chunk: chunk[0]
    ):
        reconstructed_ids[doc_id, copy] += sequences[sequence_id][
            offset : offset + length
        ]
    assert reconstructed_ids == {
        (doc_id, copy): ids_of(text)
        for doc_id, text, *_ in EDGE_CASE_ROWS
        for copy in range(1 + (doc_id == 6))
    }
    for sequence_id, _, n_tokens in assembled_rows:
        assert sequences[sequence_id][n_tokens:] == [7] * (500 - n_tokens) * (
            n_tokens.bit_count() > 1
        )


def test_sequence_with_power_of_two_length_is_not_padded(spark):
    packed_df = make_df(
        spark,
        sequence_id=[0, 1],
        offset=[0, 0],
        length=[2, 3],
        ids=[pack_ids([5, 6]), pack_ids([5, 6, 7])],
    )
    assembled_df = assemble_sequences(packed_df, max_tokens=4, pad_id=9)
    assert sorted(rows(assembled_df, "ids")) == [
        (pack_ids([5, 6]),),
        (pack_ids([5, 6, 7, 9]),),
    ]


def test_empty_input_produces_no_sequences(no_docs):
    assert rows(pack_documents(no_docs)) == []
