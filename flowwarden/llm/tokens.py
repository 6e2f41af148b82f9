"""Apply a Hugging Face ``tokenizers`` tokenizer to Arrow arrays inside Spark tasks."""

import json
import os
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from flowwarden.llm.batches import (
    cut,
    get_data_and_offsets,
    concat_binary_ranges,
    interleave,
    lengths_to_offsets,
    split_ranges_by_size,
)
from flowwarden.sources.storage import StoragePath

TOKEN_ID_DTYPE = np.dtype("<u4")
DEFAULT_VOCABULARY = "byte_bpe_50k.json"
MAX_DEFINITION_BYTES = 64 << 20

_TOKENIZER_CALL_BYTES = 32 << 10
_MAX_PLAIN_WORD_BYTES = 200
# Pre-tokenization regex that byte-level BPE uses to split text before applying merges.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
# UTF-8 lead bytes from here on encode scripts after Latin, Greek and Cyrillic. Unicode still adds
# letters in those ranges, so two regex engines may classify them differently.
_FIRST_AMBIGUOUS_BYTE = 0xD4


@dataclass(frozen=True)
class BroadcastTokenizer:
    """A broadcast tokenizer definition; ``byte_level`` means each token maps to fixed bytes."""

    definition: Broadcast
    byte_level: bool
    ranked: bool

    def codec(self) -> "Codec":
        return Codec(self.definition.value, self.byte_level, self.ranked)


def broadcast_tokenizer(
    spark: SparkSession, path: str | None = None
) -> BroadcastTokenizer:
    """Broadcast a ``tokenizer.json`` to the executors.

    ``path`` is a local file or a URI. It defaults to the byte-level vocabulary in the directory
    given by the ``TOKENIZER_DIR`` environment variable.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    definition = (
        StoragePath(spark, path).read_text()
        if "://" in path
        else Path(path).read_text("utf-8")
    )
    if len(definition.encode()) > MAX_DEFINITION_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer")
    return BroadcastTokenizer(
        spark.sparkContext.broadcast(definition), *traits(definition)
    )


@lru_cache(maxsize=4)
def traits(definition: str) -> tuple[bool, bool]:
    """Return whether a tokenizer is byte-level and whether its ids can be used as merge ranks."""
    parsed = json.loads(definition)
    byte_level = _is_byte_level(parsed)
    return byte_level, byte_level and _has_rank_ordered_vocab(
        parsed, Tokenizer.from_str(definition)
    )


def mark_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of text boundaries and positions where a space or newline follows a word.

    The byte-level BPE split pattern never groups a non-whitespace character with the whitespace
    after it and has no lookbehind, so the two sides of a boundary are encoded independently.
    """
    separator_positions = np.flatnonzero(_is_space_or_newline(data))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        separator_positions[_follows_non_whitespace(data, separator_positions)]
    ] = is_boundary[offsets] = True
    return is_boundary


class Codec:
    """Encode and decode like ``tokenizers``, without adding special tokens, truncation or padding.

    With a ``ranked`` vocabulary, each distinct word is encoded once per call, and simple words
    take a ``tiktoken`` fast path that produces the same ids in a fifth of the time.
    """

    def __init__(self, definition: str, byte_level: bool, ranked: bool):
        self._definition = definition
        self.byte_level = byte_level
        self._ranked = ranked

    def encode(self, texts: pa.Array, end_id: int | None = None) -> pa.Array:
        """Encode each text to token ids, appending ``end_id`` if given. Null is treated as empty."""
        data, offsets = get_data_and_offsets(texts)
        if self._ranked and len(data):
            boundaries = np.flatnonzero(mark_word_boundaries(data, offsets))
            words = cut(data, boundaries).dictionary_encode()
            word_ids = self._encode_words(words.dictionary).take(words.indices)
            ids = concat_binary_ranges(word_ids, np.searchsorted(boundaries, offsets))
        else:
            ids = self._ask_library(cut(data, offsets))
        if end_id is None:
            return ids
        data, offsets = get_data_and_offsets(ids)
        terminated_ids = np.insert(
            data.view(TOKEN_ID_DTYPE), offsets[1:] // TOKEN_ID_DTYPE.itemsize, end_id
        )
        return cut(
            terminated_ids, offsets + TOKEN_ID_DTYPE.itemsize * np.arange(len(offsets))
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each row of ids to text, including special tokens. Unknown ids are skipped."""
        data, offsets = get_data_and_offsets(ids)
        tokens = data.view(TOKEN_ID_DTYPE)
        row_offsets = offsets // TOKEN_ID_DTYPE.itemsize
        if self.byte_level:
            token_bytes = self._spellings.take(
                np.minimum(tokens, len(self._spellings) - 1)
            )
            texts = [
                text.decode(errors="replace")
                for text in concat_binary_ranges(token_bytes, row_offsets).to_pylist()
            ]
        else:
            rows = [row.tolist() for row in np.split(tokens, row_offsets[1:])[:-1]]
            texts = self._tokenizer.decode_batch(rows, skip_special_tokens=False)
        return pa.array(texts, pa.string())

    def token_edges(self, tokens: np.ndarray) -> np.ndarray:
        """Return the byte offsets of byte-level token boundaries, from 0 to the total length."""
        return lengths_to_offsets(
            pc.binary_length(self._spellings).to_numpy().take(tokens)
        )

    def split_at(self, tokens: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Split byte-level tokens into rows of ids at the given byte ``offsets`` in their text."""
        return cut(
            tokens,
            TOKEN_ID_DTYPE.itemsize
            * np.searchsorted(self.token_edges(tokens), offsets),
        )

    @cached_property
    def greatest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    @property
    def narrow_type(self) -> np.dtype:
        """The 16-bit dtype if every token id fits in it, otherwise `TOKEN_ID_DTYPE`."""
        return np.dtype("<u2") if self.greatest_id < 1 << 16 else TOKEN_ID_DTYPE

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _added(self) -> dict[int, bytes]:
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        return {id_: token.content.encode() for id_, token in added_tokens.items()}

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        # Byte-level vocabularies keep printable Latin-1 bytes as is and remap the rest to U+0100 and up.
        printable_bytes = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        codepoint_to_byte = dict(
            enumerate(sorted(set(range(0x100)) - printable_bytes), start=0x100)
        )
        return {
            token.translate(codepoint_to_byte).encode("latin-1"): id_
            for token, id_ in self._tokenizer.get_vocab(with_added_tokens=False).items()
            if id_ not in self._added
        }

    @cached_property
    def _spellings(self) -> pa.Array:
        """Lookup table from token id to bytes, with a trailing empty entry for out-of-range ids."""
        bytes_by_id = {id_: token for token, id_ in self._ranks.items()} | self._added
        return pa.array(
            [bytes_by_id.get(id_, b"") for id_ in range(max(bytes_by_id) + 2)],
            pa.binary(),
        )

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "plain-words",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode simple words with ``tiktoken`` and fall back to ``tokenizers`` for the rest.

        Simple words keep their boundaries when concatenated, so one call encodes them all.
        """
        data, offsets = get_data_and_offsets(words)
        is_unsafe_byte = np.arange(256) >= _FIRST_AMBIGUOUS_BYTE
        is_unsafe_byte[[token[0] for token in self._added.values()]] = True
        is_simple = (
            _is_space_or_newline(data[offsets[:-1]])
            & _follows_non_whitespace(data, offsets[1:])
            & (np.diff(offsets) <= _MAX_PLAIN_WORD_BYTES)
            & ~np.logical_or.reduceat(is_unsafe_byte.take(data), offsets[:-1])
        )
        data, offsets = get_data_and_offsets(words.filter(is_simple))
        fast_path_ids = self._merger.encode_to_numpy(
            data.tobytes().decode(), disallowed_special=()
        )
        fallback_ids = self._ask_library(words.filter(~is_simple))
        return interleave(
            self.split_at(fast_path_ids, offsets), fallback_ids, ~is_simple
        )

    def _ask_library(self, texts: pa.Array) -> pa.Array:
        ids = []
        for start, end in split_ranges_by_size(
            pc.binary_length(texts).to_numpy(), _TOKENIZER_CALL_BYTES
        ):
            batch = [text.decode() for text in texts[start:end].to_pylist()]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids += [
                np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
                for encoding in encodings
            ]
        return pa.array(ids, pa.binary())


def _is_space_or_newline(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | (data == 0x0A)


def _follows_non_whitespace(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether the character before each position is guaranteed not to be whitespace."""
    last_byte, second_last_byte = (
        data.take(positions - lag, mode="clip") for lag in (1, 2)
    )
    return (last_byte > 0x20) & ~(
        (last_byte >= 0x80)
        & np.isin(second_last_byte, _MULTIBYTE_SPACE_BYTES, kind="table")
    )


def _has_rank_ordered_vocab(definition: dict, tokenizer: Tokenizer) -> bool:
    """Check that the tokenizer splits by regex, ids follow merge order and tokens encode to themselves.

    If so, two adjacent tokens that concatenate to a token are always the pair it was merged from.
    """
    vocabulary = definition["model"]["vocab"]
    added_tokens = tokenizer.get_added_tokens_decoder()
    merged_ids = [
        vocabulary["".join(merge).replace(" ", "")]
        for merge in definition["model"]["merges"]
    ]
    return (
        tokenizer.pre_tokenizer.use_regex
        and all(prev_id < next_id for prev_id, next_id in pairwise(merged_ids))
        and all(
            len(token.content) > 1 and id_ not in merged_ids
            for id_, token in added_tokens.items()
        )
        and all(
            id_ in added_tokens or len(tokenizer.model.tokenize(token)) == 1
            for token, id_ in vocabulary.items()
        )
    )


def _is_byte_level(definition: dict) -> bool:
    """Check for standard BPE over unnormalized bytes, with no whitespace in added tokens."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model.get("type") == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not definition.get("normalizer")
        and pre_tokenizer.get("type")
        == (definition.get("decoder") or {}).get("type")
        == "ByteLevel"
        and not pre_tokenizer["add_prefix_space"]
        and all(
            token["content"].split() == [token["content"]]
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in definition.get("added_tokens", ())
        )
    )
