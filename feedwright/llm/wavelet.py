"""Wavelet matrix: an integer sequence stored as bit planes that support access, count and select queries.

Based on Claude, Navarro and Ordóñez, "The Wavelet Matrix" (2015). Plane 0 holds the most significant bit of every
value. Each subsequent plane holds the next bit, after a stable partition that puts values with a zero in the previous
plane first. Rank queries map a position from one plane to the next.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

BLOCK_BITS = 512
BLOCK_WORDS = BLOCK_BITS // 64
SELECTS_PER_BATCH = 8192
VALUES_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class BitPlane:
    """A bit vector in eight-word blocks, with the rank stored before each block and at the end (6% space overhead)."""

    length: int
    blocks: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        """Pack a boolean array into a bit plane."""
        packed = np.zeros((len(bits) // BLOCK_BITS + 1) * BLOCK_BITS // 8, np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        blocks = packed.view("<u8").reshape(-1, BLOCK_WORDS)
        ranks = np.zeros(len(blocks) + 1, "<u4")
        ranks[1:] = np.bitwise_count(blocks).sum(axis=1).cumsum()
        return cls(len(bits), blocks, ranks)

    @classmethod
    def from_buffers(cls, length: int, blocks: bytes, ranks: bytes) -> "BitPlane":
        """Wrap serialised ``blocks`` and ``ranks`` buffers without copying."""
        return cls(
            length,
            np.frombuffer(blocks, "<u8").reshape(-1, BLOCK_WORDS),
            np.frombuffer(ranks, "<u4"),
        )

    @property
    def zeros(self) -> int:
        """The number of unset bits."""
        return self.length - int(self.ranks[-1])

    def bits(self) -> np.ndarray:
        """Unpack all bits into a boolean array."""
        return np.unpackbits(
            self.blocks.view(np.uint8), count=self.length, bitorder="little"
        ).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        return self.blocks.view(np.uint8).ravel()[positions >> 3] >> (positions & 7) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block, bit_offset = np.divmod(positions, BLOCK_BITS)
        mask_widths = np.clip(
            bit_offset[:, None] - 64 * np.arange(BLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        masks = np.where(
            mask_widths == 64,
            ~np.uint64(0),
            (np.uint64(1) << mask_widths) - np.uint64(1),
        )
        return self.ranks[block] + np.bitwise_count(self.blocks[block] & masks).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: int, target_ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``target_ranks``."""
        block_ranks = (
            self.ranks.astype(np.int64)
            if bit
            else np.arange(len(self.ranks)) * BLOCK_BITS - self.ranks
        )
        block = np.searchsorted(block_ranks, target_ranks, "right") - 1
        matches = (
            np.unpackbits(self.blocks[block].view(np.uint8), axis=1, bitorder="little")
            == bit
        )
        before_target = (
            matches.cumsum(axis=1, dtype=np.int16)
            <= (target_ranks - block_ranks[block])[:, None]
        )
        return block * BLOCK_BITS + before_target.sum(axis=1)

    def follow(self, bits: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map positions with the given bit values to their positions in the next plane."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


@dataclass(frozen=True)
class WaveletMatrix:
    """A sequence of fewer than 2**32 unsigned 32-bit integers."""

    planes: list[BitPlane]

    @classmethod
    def of(cls, values: np.ndarray) -> "WaveletMatrix":
        """Build a wavelet matrix with one plane per bit of the largest value."""
        max_value = int(values.max(initial=1))
        values = values.astype(np.min_scalar_type(max_value))
        planes = []
        for shift in reversed(range(max_value.bit_length())):
            bits = values & (1 << shift) != 0
            planes.append(BitPlane.of(bits))
            reordered = np.empty_like(values)
            for chunk, indices, destination in _iter_partition_moves(
                bits, planes[-1].zeros
            ):
                reordered[destination] = values[chunk].take(indices)
            values = reordered
        return cls(planes)

    def values(self) -> np.ndarray:
        """Decode the full sequence by inverting each stable partition, from the last plane to the first."""
        values = np.zeros(
            self.planes[0].length, np.min_scalar_type((1 << len(self.planes)) - 1)
        )
        for shift, plane in enumerate(reversed(self.planes)):
            reordered, values = values, np.empty_like(values)
            reordered[plane.zeros :] |= 1 << shift
            for chunk, indices, source in _iter_partition_moves(
                plane.bits(), plane.zeros
            ):
                values[chunk][indices] = reordered[source]
        return values

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        values = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            values = 2 * values + bits
            positions = plane.follow(bits, positions)
        return values

    def count(self, value: int) -> int:
        """Return the number of occurrences of ``value``."""
        return len(self._final_range(value))

    def occurrences(self, value: int) -> np.ndarray:
        """Return the positions of ``value`` in ascending order."""
        final_range = self._final_range(value)
        all_positions = np.arange(final_range.start, final_range.stop)
        for start in range(0, len(all_positions), SELECTS_PER_BATCH):
            positions = all_positions[start : start + SELECTS_PER_BATCH]
            for shift, plane in enumerate(reversed(self.planes)):
                bit = value >> shift & 1
                positions[:] = plane.select(bit, positions - bit * plane.zeros)
        return all_positions

    def _final_range(self, value: int) -> range:
        """Return the range ``value`` occupies after the last plane's partition, where equal values are contiguous."""
        if not 0 <= value < 1 << len(self.planes):
            return range(0)
        bounds = np.array([0, self.planes[0].length])
        for level, plane in enumerate(self.planes, start=1):
            bounds = plane.follow(value >> (len(self.planes) - level) & 1, bounds)
        return range(*bounds)


def _iter_partition_moves(
    bits: np.ndarray, num_zeros: int
) -> Iterator[tuple[slice, np.ndarray, slice]]:
    """Yield a plane's stable partition in cache-sized chunks: (chunk slice, indices in chunk, destination slice)."""
    write_offsets = [0, num_zeros]
    for start in range(0, len(bits), VALUES_PER_BATCH):
        chunk = slice(start, start + VALUES_PER_BATCH)
        for bit, indices in enumerate(map(np.flatnonzero, (~bits[chunk], bits[chunk]))):
            yield chunk, indices, slice(
                write_offsets[bit], write_offsets[bit] + len(indices)
            )
            write_offsets[bit] += len(indices)
