"""Batching helpers for Python code that runs on the executors."""

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
WORD_BATCH_SIZE = 50_000


def vocabulary_path(name: str) -> str:
    """Return the default path of a public vocabulary file, under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def chunk_by_size[Item](
    items: Iterable[Item], target_size: int, size_fn: Callable[[Item], int] = len
) -> Iterator[list[Item]]:
    """Group consecutive items into chunks, yielding each chunk once its total size reaches ``target_size``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_fn(item)
        if chunk_size >= target_size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def iter_text_chunks(
    batches: Iterable[pa.Array], target_bytes: int = CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Yield UTF-8 texts in chunks of about ``target_bytes``, never splitting a text. Nulls become empty bytes."""
    for batch in batches:
        yield from chunk_by_size(
            (text.as_py() or b"" for text in batch.cast(pa.large_binary())),
            target_bytes,
        )


def map_words(
    texts: list[bytes], transform: Callable[[list[str]], list[bytes]]
) -> Iterator[bytes]:
    """Apply ``transform`` to the words of each text and yield the concatenated results per text.

    The expensive ``transform`` processes each distinct word only once, so larger chunks are cheaper per word. It
    also receives the empty string if a text starts or ends with whitespace.
    """
    words = pc.ascii_split_whitespace(pa.array(texts, pa.binary()).view(pa.string()))
    offsets = words.offsets.to_pylist()
    encoded_words = words.values.dictionary_encode()
    del words
    pa.default_memory_pool().release_unused()
    distinct_words = encoded_words.dictionary.view(pa.binary())
    chunks = []
    for start in range(0, len(distinct_words), WORD_BATCH_SIZE):
        word_batch = [
            word.decode(errors="replace")
            for word in distinct_words.slice(start, WORD_BATCH_SIZE).to_numpy(False)
        ]
        chunks.append(pa.array(transform(word_batch), pa.large_binary()))
    mapped_words = pa.chunked_array(chunks, pa.large_binary()).combine_chunks()
    indices = encoded_words.indices
    for start, end in pairwise(offsets):
        text_values = mapped_words.take(indices[start:end])
        yield text_values.buffers()[2][: text_values.total_values_length].to_pybytes()
