"""NumPy and Arrow helpers for ragged arrays: texts or lists stored as one flat array plus their lengths."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Processing a text takes a few dozen times its size in memory.
TEXT_BYTES_PER_BATCH = 1 << 20
TEXT_BYTES_PER_RELEASE = 4 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_index_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_lengths(*columns: np.ndarray) -> np.ndarray:
    """Return the length of each run of consecutive rows that are equal in all columns."""
    is_run_end = np.ones(len(columns[0]), bool)
    is_run_end[:-1] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.diff(np.flatnonzero(is_run_end), prepend=-1)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split the flat values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def list_array_to_matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Convert a list array to a matrix with one row per list, truncated or zero-padded to ``width``."""
    lists = pc.list_slice(lists, 0, width)
    matrix = np.zeros((len(lists), width))
    matrix[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = (
        lists.flatten().to_numpy()
    )
    return matrix


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of ``data`` split at the given offsets."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text, or 0 for nulls."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_bounded_slices(
    sizes: np.ndarray, max_size: int = TEXT_BYTES_PER_BATCH
) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most ``max_size``. An oversized element gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def small_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = TEXT_BYTES_PER_BATCH
) -> Iterator[pa.RecordBatch]:
    """Split the input into batches of at most ``max_bytes`` of ``text`` to bound a task's memory usage."""
    bytes_since_release = 0
    for batch in batches:
        sizes = byte_lengths(batch["text"])
        for row_slice in iter_bounded_slices(sizes, max_bytes):
            yield batch[row_slice]
            bytes_since_release += sizes[row_slice].sum()
            if bytes_since_release >= TEXT_BYTES_PER_RELEASE:
                release_memory()
                bytes_since_release = 0
    release_memory()


def release_memory() -> None:
    """Release freed memory that Arrow and the C heap would otherwise retain in a worker that outlives the task."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
