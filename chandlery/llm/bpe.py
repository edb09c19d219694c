"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

The rank file is read once on the driver and serialized with the tasks, so executors need neither
the file nor network access. No shuffle is required. Long texts are encoded in chunks, split only at
boundaries that no match of the split pattern can span, so the ids match those of the unsplit text.
"""

import base64
import os
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from chandlery.functions.columns import ColumnOrName, as_column
from chandlery.llm.batches import values_of
from chandlery.llm.corpus import text_bytes
from chandlery.llm.words import CHUNK_LENGTH, chunk_text

RANK_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern used to train the ranks; BPE merges never cross a match boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A match always ends at the start of whitespace and at the end of a run of letters or digits.
_SAFE_BOUNDARY = regex.compile(
    r"(?<=\P{White_Space})(?=\p{White_Space})"
    r"|(?<=[A-Za-z])(?=\p{ASCII})(?![A-Za-z])"
    r"|(?<=[0-9])(?=\p{ASCII})(?![0-9])"
)


def encode(
    text: ColumnOrName, rank_file: str | None = None, chunk_length: int = CHUNK_LENGTH
) -> Column:
    """Encode the full text as an ``array<int>`` of token ids, empty for null or empty text.

    Special tokens are encoded as ordinary text, and invalid UTF-8 is replaced with U+FFFD.
    ``rank_file`` defaults to ``RANK_FILE`` in the ``$TOKENIZER_DIR`` directory. The ids are
    independent of ``chunk_length`` and of all other columns and rows.
    """
    ranks = _read_ranks(rank_file)

    @arrow_udf("array<int>")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_Codec(ranks, chunk_length).encode, batches)

    return encode_texts(text_bytes(text))


def decode(ids: ColumnOrName, rank_file: str | None = None) -> Column:
    """Decode token ids to raw bytes, which may end in an incomplete UTF-8 character.

    A null array is treated as empty. An id that is null or not in the rank file raises an error.
    """
    ranks = _read_ranks(rank_file)

    @arrow_udf("binary")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_Codec(ranks).decode, batches)

    return decode_ids(as_column(ids))


def encode_and_decode(text: ColumnOrName, rank_file: str | None = None) -> Column:
    """Return a struct of the ``ids`` from ``encode`` and their ``decoded`` bytes.

    Uses one Python worker per task, whereas ``decode(encode(text))`` needs two.
    """
    ranks = _read_ranks(rank_file)

    @arrow_udf("ids array<int>, decoded binary")
    def round_trip_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _Codec(ranks)
        for ids in map(codec.encode, batches):
            yield pa.StructArray.from_arrays(
                [ids, codec.decode(ids)], ["ids", "decoded"]
            )

    return round_trip_texts(text_bytes(text))


class _Codec:
    """Per-task BPE encoder and decoder."""

    def __init__(self, rank_lines: bytes, chunk_length: int = CHUNK_LENGTH):
        fields = rank_lines.split()
        self._ranks = dict(
            zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]))
        )
        self._splitting = self._encoding(SPLIT_PATTERN)
        self._piece_length = chunk_length

    def encode(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            list(map(self._ids_of, texts.to_pylist())), pa.list_(pa.int32())
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        decoded = [
            self._splitting.decode_bytes(ids.tolist()) for ids in values_of(id_lists)
        ]
        return pa.array(decoded, pa.binary())

    def _ids_of(self, text: bytes) -> np.ndarray:
        id_arrays = [np.empty(0, np.uint32)]
        for chunk in chunk_text(
            text.decode(errors="replace"), _SAFE_BOUNDARY, self._piece_length
        ):
            if len(chunk) <= 2 * CHUNK_LENGTH:
                encoding, segments = self._splitting, [chunk]
            else:
                # tiktoken's regex engine overflows its stack on very long runs of whitespace.
                encoding, segments = self._unsplit, regex.findall(SPLIT_PATTERN, chunk)
            id_arrays += [
                encoding.encode_to_numpy(s, disallowed_special=()) for s in segments
            ]
        return np.concatenate(id_arrays).view(np.int32)

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._encoding(r"[\s\S]+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


def _read_ranks(rank_file: str | None) -> bytes:
    if rank_file is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("give a rank file, or name its folder in TOKENIZER_DIR")
    return Path(rank_file or Path(os.environ["TOKENIZER_DIR"], RANK_FILE)).read_bytes()
