"""Serialize non-negative integer arrays to one compressed blob, so millions of values can be shuffled as one row."""

import numpy as np
import zstandard


def serialize_arrays(*arrays: np.ndarray) -> bytes:
    """Downcast and compress the arrays. Types under 64 bits are split into byte planes, which compress better."""
    downcast_arrays = [
        array.astype(np.min_scalar_type(array.max(initial=0)).newbyteorder("<"))
        for array in arrays
    ]
    header = np.array(
        [
            len(downcast_arrays),
            *(
                field
                for array in downcast_arrays
                for field in (len(array), array.itemsize)
            ),
        ],
        "<i8",
    )
    buffers = (
        array.view(np.uint8)
        .reshape(-1, array.itemsize)
        .tobytes(_get_byte_order_layout(array.itemsize))
        for array in downcast_arrays
    )
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        size=header.nbytes + sum(a.nbytes for a in downcast_arrays)
    )
    blocks = [
        compressor.compress(buffer)
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for buffer in (header.tobytes(), *buffers)
    ]
    return b"".join([*blocks, compressor.flush()])


def deserialize_arrays(payload: bytes) -> list[np.ndarray]:
    """Decode the output of ``serialize_arrays`` into int64 arrays."""
    data = np.frombuffer(zstandard.decompress(payload), np.uint8)
    offset = 8 + 16 * int(data[:8].view("<i8")[0])
    arrays = []
    for length, itemsize in data[8:offset].view("<i8").reshape(-1, 2).tolist():
        byte_matrix = data[offset : offset + length * itemsize].reshape(
            (length, itemsize), order=_get_byte_order_layout(itemsize)
        )
        arrays.append(byte_matrix.ravel().view(f"<u{itemsize}").astype(np.int64))
        offset += length * itemsize
    return arrays


def _get_byte_order_layout(itemsize: int) -> str:
    """Return the NumPy memory order. 64-bit values (hashes) stay contiguous so the compressor can find duplicates."""
    return "C" if itemsize == 8 else "F"
