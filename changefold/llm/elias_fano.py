"""Elias-Fano coding of a non-decreasing sequence, with constant-time random access to any range.

For n values below u, the lowest log2(u / n) bits of each value are stored verbatim and the high bits in
unary, as the gaps in a bit vector. This takes under 2 + log2(u / n) bits per value, rounded up.
"""

from __future__ import annotations

import struct
from typing import BinaryIO, NamedTuple

import numpy as np

# Set-bit positions are sampled at this interval, which adds an eighth of a bit per value.
_SAMPLE_INTERVAL = 256
# Header fields: value count, low-bit width, and bit vector length in bytes.
_HEADER = "<IBI"


class EliasFano(NamedTuple):
    """A compressed sequence of up to 2^30 non-decreasing unsigned 64-bit integers."""

    size: int
    low_width: int
    lows: np.ndarray
    highs: np.ndarray
    samples: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-decreasing array of values."""
        values = values.astype(np.uint64)
        size = len(values)
        if np.any(values[1:] < values[:-1]):
            raise ValueError("the values must not decrease")
        low_width = max((int(values[-1]) // size).bit_length() - 1, 0) if size else 0
        bits = np.unpackbits(
            values.astype("<u8").view(np.uint8).reshape(size, 8),
            axis=1,
            bitorder="little",
        )
        set_bits = (values >> np.uint64(low_width)).astype(np.int64) + np.arange(size)
        unary = np.zeros(set_bits.max(initial=-1) + 1, np.uint8)
        unary[set_bits] = 1
        lows, highs = (
            np.packbits(part, bitorder="little")
            for part in (bits[:, :low_width], unary)
        )
        return cls(
            size, low_width, lows, highs, set_bits[::_SAMPLE_INTERVAL].astype("<u4")
        )

    def select(self, start: int, stop: int) -> np.ndarray:
        """Decode the values at indices ``[start, stop)``, reading only the bits between the two enclosing samples."""
        if not 0 <= start <= stop <= self.size:
            raise IndexError(
                f"places {start} to {stop} are not among {self.size} values"
            )
        count = stop - start
        if count == 0:
            return np.zeros(0, np.uint64)
        start_sample, skip = divmod(start, _SAMPLE_INTERVAL)
        stop_sample = -(-stop // _SAMPLE_INTERVAL)
        start_bit = int(self.samples[start_sample])
        stop_bit = (
            int(self.samples[stop_sample])
            if stop_sample < len(self.samples)
            else 8 * len(self.highs)
        )
        set_bits = (
            start_bit
            + np.flatnonzero(_unpack_bit_range(self.highs, start_bit, stop_bit))[
                skip : skip + count
            ]
        )
        high = (set_bits - np.arange(start, stop)).astype(np.uint64)
        low_bits = _unpack_bit_range(
            self.lows, start * self.low_width, stop * self.low_width
        ).reshape(count, self.low_width)
        low = low_bits @ (np.uint64(1) << np.arange(self.low_width, dtype=np.uint64))
        return high << np.uint64(self.low_width) | low

    def to_bytes(self) -> bytes:
        """Serialize the header, low bits, bit vector and samples, all little-endian."""
        header = struct.pack(_HEADER, self.size, self.low_width, len(self.highs))
        return (
            header + self.lows.tobytes() + self.highs.tobytes() + self.samples.tobytes()
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> EliasFano:
        """Deserialize the output of ``to_bytes`` from a binary stream."""
        size, low_width, high_bytes = struct.unpack(
            _HEADER, stream.read(struct.calcsize(_HEADER))
        )
        lows = np.frombuffer(stream.read(-(-size * low_width // 8)), np.uint8)
        highs = np.frombuffer(stream.read(high_bytes), np.uint8)
        samples = np.frombuffer(stream.read(4 * -(-size // _SAMPLE_INTERVAL)), "<u4")
        return cls(size, low_width, lows, highs, samples)


def _unpack_bit_range(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")[
        start % 8 :
    ][: stop - start]
