"""Array steps that the corpus operators share inside their tasks."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Charged for each text on top of its bytes, so that a run of empty texts is bounded too.
_BYTES_PER_ROW = 16


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs starts and, last, where they end."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all given ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of several consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def batch_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Cut items into consecutive portions that exceed ``limit`` by their last item at most."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    ).tolist()
    return list(map(slice, starts, [*starts[1:], len(sizes)]))


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """The UTF-8 length of each text; 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def text_batch_slices(texts: pa.Array, max_bytes: int) -> list[slice]:
    """``portions`` of whole texts."""
    return batch_slices(byte_lengths(texts) + _BYTES_PER_ROW, max_bytes)


def release_memory() -> None:
    """Hand back the memory that Arrow has freed; a worker outlives its task and would keep it."""
    pa.default_memory_pool().release_unused()


def map_in_batches(
    compute: Callable[[pa.Array], pa.Array], texts: pa.Array, max_bytes: int
) -> pa.Array:
    """``compute`` one value per text, on few enough texts at a time to bound its memory."""
    texts = texts.fill_null("")
    values = pa.concat_arrays(
        [compute(texts[part]) for part in text_batch_slices(texts, max_bytes)]
    )
    release_memory()
    return values


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all non-null texts in one array, and how many each text has."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    offsets = lists.offsets.to_numpy()
    is_word = byte_lengths(words) > 0
    blanks = np.flatnonzero(~is_word)
    counts = np.diff(offsets - np.searchsorted(blanks, offsets))
    return words.filter(is_word) if blanks.size else words, counts


def join_utf8(texts: pa.Array, separator: str = "") -> bytes:
    """The UTF-8 bytes of all non-null texts, with a separator between them."""
    whole = pa.ListArray.from_arrays([0, len(texts)], texts)
    return (
        pc.binary_join(whole, pa.scalar(separator, texts.type))[0]
        .as_buffer()
        .to_pybytes()
    )


def sliding_uint64(data: bytes) -> np.ndarray:
    """For each position, the eight bytes from there as one number; the first is the lowest."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def build_span_lists(
    counts: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Lists with ``counts`` of the spans each, as structs of ``start`` and ``end``."""
    bounds = [pa.array(starts, pa.int64()), pa.array(ends, pa.int64())]
    spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    return pa.ListArray.from_arrays(lengths_to_offsets(counts), spans)
