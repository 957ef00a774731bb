"""Encodes texts as token ids with an existing byte-level BPE vocabulary."""

import base64
import re
from collections.abc import Callable
from functools import cache
from itertools import cycle
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import tiktoken

from dealsift.functions.text import WHITE_SPACE as UNICODE_WHITE_SPACE
from dealsift.llm.arrays import to_binary_array, to_bytes_and_offsets
from dealsift.llm.words import WHITE_SPACE, bytes_in, is_one_of

# The pre-tokenization pattern that GPT-2-style byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_VISIBLE_ASCII = bytes_in(rb"[!-~]")
# Matches the piece that SPLIT_PATTERN produces for a very long whitespace run. The tokenizer's regex engine overflows
# its stack on such a run, so it is extracted beforehand and encoded separately.
_LONG_RUN = 10_000
_SPACE = f"[{UNICODE_WHITE_SPACE}]"
_LONG_SPACE_PIECE = re.compile(
    rf"(?<!{_SPACE})({_SPACE}{{{_LONG_RUN},}})(?={_SPACE}|\Z)"
)


class BytePairVocabulary(NamedTuple):
    """A mapping from token bytes to ids. The id after the highest one is the end-of-document and padding token."""

    ranks: dict[bytes, int]

    @classmethod
    def load(cls, path: str) -> Self:
        """Read a ``.tiktoken`` file."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    @property
    def end_id(self) -> int:
        return max(self.ranks.values()) + 1

    def encoding(self, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "byte pairs", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
        )

    def batch_encoder(self) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        """Return a function that encodes texts as flat token ids and offsets, appending the end id to each text.

        No token spans a visible character and the whitespace after it. Texts are split at these boundaries, and each
        distinct chunk in a batch is encoded only once. The ids match the tokenizer's for text of any length. Invalid
        UTF-8 bytes become U+FFFD.
        """
        encode = self.encoding().encode_ordinary
        end_id = self.end_id
        get_encoding = cache(self.encoding)

        def encode_piece(piece: str) -> list[int]:
            return get_encoding("(?s).+").encode_ordinary(piece)

        def encode_chunk(chunk: bytes) -> list[int]:
            text = chunk.decode(errors="replace")
            if len(text) < _LONG_RUN:
                return encode(text)
            parts = zip(cycle([encode, encode_piece]), _LONG_SPACE_PIECE.split(text))
            return [token for encode_part, part in parts for token in encode_part(part)]

        def encode_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            data, text_offsets = to_bytes_and_offsets(texts)
            is_boundary = np.zeros(len(data) + 1, bool)
            is_boundary[1:-1] = (
                is_one_of(data, _VISIBLE_ASCII)[:-1] & is_one_of(data, WHITE_SPACE)[1:]
            )
            is_boundary[text_offsets] = True
            boundaries = np.flatnonzero(is_boundary)
            chunks = to_binary_array(data, boundaries).dictionary_encode()
            distinct_chunks = chunks.dictionary.to_numpy(zero_copy_only=False)
            tokens = pa.array(
                map(encode_chunk, distinct_chunks), pa.large_list(pa.uint32())
            ).take(chunks.indices)
            offsets = tokens.offsets.to_numpy()[
                np.searchsorted(boundaries, text_offsets)
            ]
            return np.insert(
                tokens.values.to_numpy(), offsets[1:], end_id
            ), offsets + np.arange(len(offsets))

        return encode_batch
