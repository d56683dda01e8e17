"""Integers in patched frame-of-reference blocks.

A block holds its minimum, the distances from it packed at a width that fits
nearly all of them, and a list of exceptions: places and high bits of those that
need more.
"""

from __future__ import annotations

import struct

import numpy as np

BLOCK = 8192  # values in a block
FITTING = 0.95  # share of a block's values that the packed width must fit
HEADER = struct.Struct("<IIBI")  # values, minimum, width, exceptions


def pack(values: np.ndarray) -> bytes:
    """One block of unsigned 32-bit ``values`` (at least one)."""
    low = int(values.min())
    distances = (values - np.uint32(low)).astype(np.uint32)
    usual = int(np.partition(distances, at := int(FITTING * (len(distances) - 1)))[at])
    width = usual.bit_length()
    over = np.flatnonzero(distances >> np.uint32(width)) if width < 32 else np.zeros(0, np.intp)
    bits = np.unpackbits(distances.astype("<u4").view(np.uint8).reshape(-1, 4)[:, : (width + 7) // 8], axis=1, bitorder="little")
    return b"".join([
        HEADER.pack(len(values), low, width, len(over)),
        np.packbits(bits[:, :width], bitorder="little").tobytes(),
        over.astype("<u4").tobytes(),
        (distances[over] >> np.uint32(min(width, 31))).astype("<u4").tobytes(),
    ])


def unpack(block: bytes | memoryview) -> np.ndarray:
    """The values of one block."""
    count, low, width, exceptions = HEADER.unpack_from(block)
    at = HEADER.size + (count * width + 7) // 8
    bits = np.unpackbits(np.frombuffer(block, np.uint8, at - HEADER.size, HEADER.size), count=count * width, bitorder="little")
    octets = np.zeros((count, 4), np.uint8)
    octets[:, : (width + 7) // 8] = np.packbits(bits.reshape(count, width), axis=1, bitorder="little")
    distances = octets.view("<u4").ravel()
    places = np.frombuffer(block, "<u4", exceptions, at)
    distances[places] |= np.frombuffer(block, "<u4", exceptions, at + 4 * exceptions) << np.uint32(min(width, 31))
    return distances + np.uint32(low)
