"""Tokenize documents and split them into pieces that fit the training sequence length."""

import struct
from collections.abc import Iterator
from functools import cache, partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, inline
from tokenizers import Tokenizer

from estate_analytics.llm.batches import (
    chunk_by_size,
    iter_text_chunks,
    map_words,
    vocabulary_path,
)

ID_TYPE = np.dtype("<u4")
PIECES_TYPE = pa.list_(
    pa.struct(
        {
            "piece": pa.int32(),
            "start": pa.int64(),
            "length": pa.int64(),
            "ids": pa.binary(),
        }
    )
)
CHUNK_BYTES = 24 << 20
BATCH_BYTES = 2 << 20
WORDS_PER_CALL = 256
SEPARATOR = "\x01"


def tokenize_into_pieces(
    docs_df: DataFrame,
    capacity: int = 4096,
    eos_id: int = 1,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and ``ids``.

    Each document is encoded without added special tokens and terminated with ``eos_id``; a null or empty text yields
    only that id. Only documents longer than ``capacity`` are split, into full pieces and a remainder. ``ids`` holds
    packed little-endian uint32 values. Duplicate rows each produce their own pieces; other columns are dropped.
    ``tokenizer_file`` is read on the driver and broadcast.
    """
    tokenizer_json = Path(
        tokenizer_file or vocabulary_path("word_bpe_49k.json")
    ).read_text("utf-8")
    tokenizer_broadcast = docs_df.sparkSession.sparkContext.broadcast(tokenizer_json)

    def split_into_pieces(encoded: bytes) -> list[tuple]:
        ids = np.frombuffer(encoded + _pack_ids([eos_id]), ID_TYPE)
        pieces = (
            ids[start : start + capacity] for start in range(0, len(ids), capacity)
        )
        return [
            (i, i * capacity, len(piece), piece.tobytes())
            for i, piece in enumerate(pieces)
        ]

    @arrow_udf("array<struct<piece int, start long, length long, ids binary>>")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_str(tokenizer_broadcast.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        by_word = _supports_word_encoding(tokenizer)
        for texts in iter_text_chunks(batches, CHUNK_BYTES):
            full_text_ids = (
                _encode(tokenizer, text.decode(errors="replace")) for text in texts
            )
            for encoded in chunk_by_size(
                _encode_by_word(tokenizer, texts) if by_word else full_text_ids,
                BATCH_BYTES,
            ):
                yield pa.array(map(split_into_pieces, encoded), PIECES_TYPE)

    return docs_df.select("doc_id", inline(tokenize("text")))


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _encode(tokenizer: Tokenizer, text: str) -> bytes:
    return _pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)


def _supports_word_encoding(tokenizer: Tokenizer) -> bool:
    """Check whether :func:`_encode_by_word` works for the tokenizer, e.g. one that ignores whitespace and case."""
    probe = " It's  two\tWORDS,\n\n Hello., 12 34 ! ?\r\n\v\fend. "
    return [_encode(tokenizer, probe)] == list(
        _encode_by_word(tokenizer, [probe.encode()])
    )


def _encode_by_word(tokenizer: Tokenizer, texts: list[bytes]) -> Iterator[bytes]:
    """Build each text's token ids from the encodings of its distinct words.

    ASCII alphabetic words need no normalization or pre-tokenization, so they are passed directly to the model.
    "Word," and "word" share one cached stem encoding.
    """
    model_tokenize = tokenizer.model.tokenize
    encode_stem = cache(
        lambda stem: _pack_ids([token.id for token in model_tokenize(stem)])
    )
    encode_suffix = cache(partial(_encode, tokenizer))

    def encode_words(words: list[str]) -> list[bytes]:
        fast_path_ids = [
            word.isascii()
            and (stem := word.rstrip(".,")).isalpha()
            and encode_stem(stem.lower()) + encode_suffix(word[len(stem) :])
            for word in words
        ]
        fallback_words = (word for word, ids in zip(words, fast_path_ids) if not ids)
        fallback_ids = (
            ids
            for batch in batched(fallback_words, WORDS_PER_CALL)
            for ids in _encode_word_batch(tokenizer, batch)
        )
        return [ids or next(fallback_ids) for ids in fast_path_ids]

    return map_words(texts, encode_words)


def _encode_word_batch(tokenizer: Tokenizer, words: tuple[str, ...]) -> list[bytes]:
    """Encode separator-joined words in one call to reduce overhead, or individually if the separator is ambiguous."""
    separator_ids = np.frombuffer(_encode(tokenizer, SEPARATOR), ID_TYPE)
    encoded = _encode(tokenizer, f" {SEPARATOR} ".join([*words, ""]))
    ends = (
        np.flatnonzero(np.isin(np.frombuffer(encoded, ID_TYPE), separator_ids))
        * ID_TYPE.itemsize
    ).tolist()
    if len(separator_ids) != 1 or len(ends) != len(words):
        return [_encode(tokenizer, word) for word in words]
    return [
        encoded[start:end]
        for start, end in zip([0, *(end + ID_TYPE.itemsize for end in ends)], ends)
    ]
