"""Encode full texts as token IDs, packed into bytes as little-endian unsigned 32-bit integers."""

import re
import string
import struct
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from vitalake.llm.batches import counts_to_offsets

Encoder = Callable[[pa.Array], pa.Array]

ID_BYTES = 4
_REMEMBERED_STEMS = 500_000
_SUFFIX_CACHE_SIZE = 100_000
_MAX_CACHED_LENGTH = 32

_LATIN1_LETTERS = "".join(
    re.findall("[A-Za-zÀ-ÖØ-öø-ÿ]", "".join(map(chr, range(256))))
)
_PROBE_TEXT = " ".join(
    [
        _LATIN1_LETTERS,
        "It's  done",
        *(f"Word{char}word{char}" for char in string.printable),
    ]
)


def pack_ids(ids: Sequence[int]) -> bytes:
    """Serialize token IDs as little-endian uint32 values."""
    return struct.pack(f"<{len(ids)}I", *ids)


def build_text_encoder(tokenizer_json: str) -> Encoder:
    """Build a function that encodes non-null texts as token IDs, from a JSON tokenizer definition.

    No special tokens are added and nothing is truncated. A lowercasing tokenizer with end-of-word
    suffixes encodes each word independently of context, so words can be encoded once and cached,
    which is several times faster. A probe text checks whether the tokenizer supports this fast path.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_full_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_ids_of(tokenizer, text) for text in texts.to_pylist()], pa.binary()
        )

    if not (
        getattr(tokenizer.model, "end_of_word_suffix", None) and tokenizer.pre_tokenizer
    ):
        return encode_full_texts
    encode_by_word = _build_word_encoder(tokenizer)
    probe = pa.array([_PROBE_TEXT])
    return (
        encode_by_word
        if encode_by_word(probe).equals(encode_full_texts(probe))
        else encode_full_texts
    )


def _ids_of(tokenizer: Tokenizer, text: str) -> bytes:
    return pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)


def _build_word_encoder(tokenizer: Tokenizer) -> Encoder:
    """Build an encoder that caches stems and suffixes, so ``Word``, ``word`` and ``word,`` share BPE merges."""
    tokenize = tokenizer.model.tokenize
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    char_map = {ord(letter): pre_tokenize(letter)[0][0] for letter in _LATIN1_LETTERS}

    def encode_stem(stem: str) -> bytes:
        return pack_ids(
            [
                token.id
                for token in tokenize(
                    stem if stem.isascii() else stem.translate(char_map)
                )
            ]
        )

    stem_cache = _EncodingCache(encode_stem, _REMEMBERED_STEMS)
    suffix_cache = _EncodingCache(
        lambda suffix: _ids_of(tokenizer, suffix), _SUFFIX_CACHE_SIZE
    )

    def encode(texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        stems, suffixes = _split_stem_and_suffix(words.dictionary)
        ids = pc.binary_join_element_wise(
            stem_cache.encode(pc.utf8_lower(stems)), suffix_cache.encode(suffixes), b""
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids.take(words.indices)), b""
        )

    return encode


def _split_stem_and_suffix(words: pa.StringArray) -> tuple[pa.Array, pa.Array]:
    """Split words into stems and suffixes. ``words`` must not be a slice, as stems are read from its raw buffer.

    The stem is the leading run of Latin-1 letters, up to the end of the word or an ASCII non-letter,
    which cannot merge with them. If any other character follows, the whole word is the suffix.
    """
    after_letters = pc.utf8_ltrim(words, _LATIN1_LETTERS)
    suffixes = pc.if_else(pc.less(after_letters, "\x80"), after_letters, words)
    word_lengths, suffix_lengths = (
        pc.binary_length(array).to_numpy() for array in (words, suffixes)
    )
    offsets = counts_to_offsets(
        np.column_stack([word_lengths - suffix_lengths, suffix_lengths])
    ).astype(np.int32)
    return (
        pa.StringArray.from_buffers(
            2 * len(words), pa.py_buffer(offsets), words.buffers()[2]
        )[::2],
        suffixes,
    )


class _EncodingCache(dict):
    """A cache of token IDs for up to ``capacity`` short texts, which encodes on a cache miss."""

    def __init__(self, encode_fn: Callable[[str], bytes], capacity: int) -> None:
        super().__init__()
        self._ids_of, self._capacity = encode_fn, capacity

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token IDs for each text, with one lookup per distinct value."""
        distinct = texts.dictionary_encode()
        ids = map(self.__getitem__, distinct.dictionary.to_numpy(zero_copy_only=False))
        return pa.array(list(ids), pa.binary()).take(distinct.indices)

    def __missing__(self, text: str) -> bytes:
        ids = self._ids_of(text)
        if len(self) >= self._capacity:
            self.clear()
        if len(text) <= _MAX_CACHED_LENGTH:
            self[text] = ids
        return ids
