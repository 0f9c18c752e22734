"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Each block stores 256 values as offsets from the block minimum, bit-packed at a width that covers a
chosen percentile of them. Values that need more bits are **exceptions**, whose high bits are stored
separately and patched in during decoding.

====================== ==========================================================================
4 bytes                block minimum, little-endian
3 bytes                bit width, exception count, bytes per exception
32 bytes per bit       one bit plane per bit of width, least significant first
1 byte per exception   exception positions within the block
remaining bytes        exception high bits, little-endian
====================== ==========================================================================
"""

import math

import numpy as np

from footfall.llm.batches import concat_ranges

BLOCK_SIZE = 256

_PLANE_BYTES = BLOCK_SIZE // 8
_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("patches", "u1"), ("patch_bytes", "u1")]
)


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _section_sizes(headers: np.ndarray) -> np.ndarray:
    """Return the byte sizes of each block's header, bit planes, exception positions and values."""
    bit_width = headers["width"].astype(np.int64)
    n_patches = headers["patches"].astype(np.int64)
    header_sizes = np.full(len(headers), _HEADER_DTYPE.itemsize)
    return np.stack(
        [
            header_sizes,
            bit_width * _PLANE_BYTES,
            n_patches,
            n_patches * headers["patch_bytes"],
        ],
        1,
    )


def _byte_section_ids(headers: np.ndarray) -> np.ndarray:
    """Return the section ID (0-3) of every byte in the encoded blocks."""
    section_ids = np.tile(np.arange(4, dtype=np.uint8), len(headers))
    return np.repeat(section_ids, _section_sizes(headers).ravel())


def _stored_plane_mask(headers: np.ndarray) -> np.ndarray:
    return np.arange(headers["width"].max(initial=0)) < headers["width"][:, None]


def _stored_patch_byte_mask(headers: np.ndarray) -> np.ndarray:
    return np.arange(4) < np.repeat(headers["patch_bytes"], headers["patches"])[:, None]


def encode_blocks(
    values: np.ndarray, percentile: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and block sizes, padding the last block with the last value."""
    padded = np.concatenate([values, np.repeat(values[-1:], -len(values) % BLOCK_SIZE)])
    blocks = padded.astype(np.uint32, copy=False).reshape(-1, BLOCK_SIZE)
    sorted_blocks = np.sort(blocks, axis=1)
    minimum = sorted_blocks[:, 0]
    residuals = blocks - minimum[:, None]
    bit_width = _bit_lengths(
        sorted_blocks[:, math.ceil(percentile / 100 * (BLOCK_SIZE - 1))] - minimum
    )
    high_bits = residuals >> bit_width.astype(np.uint32)[:, None]
    patched_blocks, positions = np.nonzero(high_bits)

    headers = np.empty(len(blocks), _HEADER_DTYPE)
    headers["minimum"], headers["width"] = minimum, bit_width
    headers["patches"] = np.bincount(patched_blocks, minlength=len(blocks))
    headers["patch_bytes"] = (
        _bit_lengths(sorted_blocks[:, -1] - minimum) - bit_width + 7
    ) // 8
    plane_mask = _stored_plane_mask(headers)
    planes = np.empty((*plane_mask.shape, _PLANE_BYTES), np.uint8)
    for bit in range(plane_mask.shape[1]):
        planes[:, bit] = np.packbits((residuals & np.uint32(1 << bit)) != 0, axis=1)
    patches = (
        high_bits[patched_blocks, positions].astype("<u4").view(np.uint8).reshape(-1, 4)
    )

    section_ids = _byte_section_ids(headers)
    encoded = np.empty(len(section_ids), np.uint8)
    encoded[section_ids == 0] = headers.view(np.uint8)
    encoded[section_ids == 1] = planes[plane_mask].ravel()
    encoded[section_ids == 2] = positions
    encoded[section_ids == 3] = patches[_stored_patch_byte_mask(headers)]
    return encoded, _section_sizes(headers).sum(axis=1)


def decode_blocks(encoded: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Decode all values from consecutive blocks, given each block's byte offset in ``encoded``."""
    headers = encoded[
        concat_ranges(offsets, np.full(len(offsets), _HEADER_DTYPE.itemsize))
    ].view(_HEADER_DTYPE)
    section_ids = _byte_section_ids(headers)
    plane_mask = _stored_plane_mask(headers)
    planes = np.zeros((*plane_mask.shape, _PLANE_BYTES), np.uint8)
    planes[plane_mask] = encoded[section_ids == 1].reshape(-1, _PLANE_BYTES)
    values = np.zeros((len(headers), BLOCK_SIZE), np.uint32)
    for bit in reversed(range(plane_mask.shape[1])):
        values <<= 1
        values |= np.unpackbits(planes[:, bit], axis=1)

    patched_blocks = np.repeat(np.arange(len(headers)), headers["patches"])
    patches = np.zeros((len(patched_blocks), 4), np.uint8)
    patches[_stored_patch_byte_mask(headers)] = encoded[section_ids == 3]
    high_bits = patches.view("<u4").ravel() << headers["width"][patched_blocks]
    values[patched_blocks, encoded[section_ids == 2]] |= high_bits
    return (values + headers["minimum"][:, None]).ravel()
