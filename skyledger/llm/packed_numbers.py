"""Compact binary encoding for integer arrays. Storing one Spark row per integer would take several times more space."""

import numpy as np
import zstandard


def pack(numbers: np.ndarray) -> bytes:
    """Compress non-negative integers one byte plane at a time, so mostly zero high bytes take almost no space."""
    numbers = numbers.astype("<u8")
    byte_width = max(1, (int(numbers.max(initial=0)).bit_length() + 7) // 8)
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        size=byte_width * len(numbers)
    )
    planes = numbers.view(np.uint8).reshape(-1, 8).T[:byte_width]
    blocks = [
        compressor.compress(plane.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([bytes([byte_width]), *blocks, compressor.flush()])


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(
        data[0], -1
    )
    numbers = np.zeros((planes.shape[1], 8), np.uint8)
    numbers[:, : len(planes)] = planes.T
    return numbers.view("<u8").ravel()


def pack_rising(numbers: np.ndarray) -> bytes:
    """Delta-encode and compress mostly increasing unsigned 64-bit integers."""
    return pack(np.diff(numbers, prepend=np.uint64(0)))


def unpack_deltas(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data))
