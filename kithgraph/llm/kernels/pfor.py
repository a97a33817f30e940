"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers, in blocks of 128.

A block stores each value as a delta from the block's minimum. Its byte layout is:

====================  ================================================================================================
4                     the minimum, little-endian
1                     the packed width ``w`` in bits
1                     the number of exceptions ``n``: values whose delta needs more than ``w`` bits
1                     the number of bytes ``h`` needed for the high bits of the largest exception
``16 * w``            the low ``w`` bits of all deltas, as consecutive bit planes, least significant first
``n * (1 + h)``       for each exception, its position in the block followed by its high bits, little-endian
====================  ================================================================================================

``w`` is the bit width of the delta at a given percentile, or of the largest delta if exceptions would save no space.
The last block is padded with its last value. Any block can be decoded independently, given its byte offset.
"""

import math

import numpy as np

from kithgraph.llm.kernels import ragged

BLOCK_VALUES = 128

_HEADER_DTYPE = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)
_PLANE_BYTES = BLOCK_VALUES // 8


def pack(values: np.ndarray, percentile: float = 90) -> tuple[bytes, np.ndarray]:
    """Encode a non-empty array, and return the encoded bytes and the byte offset of each block."""
    blocks = np.pad(
        values.astype(np.uint32), (0, -len(values) % BLOCK_VALUES), "edge"
    ).reshape(-1, BLOCK_VALUES)
    header = _choose_frames(blocks, percentile)
    deltas = blocks - header["base"][:, None]
    widths = header["width"].astype(np.int64)
    sizes = (
        _HEADER_DTYPE.itemsize
        + _PLANE_BYTES * widths
        + header["exceptions"] * (1 + header["high_bytes"].astype(int))
    )
    bounds = ragged.lengths_to_bounds(sizes)
    block_offsets = bounds[:-1]
    data = np.zeros(bounds[-1], np.uint8)
    _overlapping_view(data, _HEADER_DTYPE)[block_offsets] = header
    for bit in range(widths.max()):
        plane = np.packbits(deltas & 1 << bit != 0, axis=1, bitorder="little").view(
            f"V{_PLANE_BYTES}"
        )[:, 0]
        _overlapping_view(data, plane.dtype)[
            _bit_plane_offset(block_offsets[widths > bit], bit)
        ] = plane[widths > bit]

    block_idx, exception_offsets, high_bytes = _locate_exceptions(header, block_offsets)
    patched_idx = np.flatnonzero(header["exceptions"])
    data[exception_offsets] = positions = np.nonzero(
        deltas[patched_idx] >> header["width"][patched_idx, None]
    )[1]
    high_bits = deltas[block_idx, positions] >> widths[block_idx]
    for byte in range(high_bytes.max(initial=0)):
        data[exception_offsets[high_bytes > byte] + 1 + byte] = (
            high_bits[high_bytes > byte] >> 8 * byte & 0xFF
        )
    return data.tobytes(), block_offsets


def unpack(encoded: bytes, block_offsets: np.ndarray) -> np.ndarray:
    """Decode the blocks at ``block_offsets`` into one flat array of 128 values per block."""
    data = np.frombuffer(encoded, np.uint8)
    header = _overlapping_view(data, _HEADER_DTYPE)[block_offsets]
    values = np.zeros((len(block_offsets), BLOCK_VALUES), np.uint32)
    for bit in range(header["width"].max(initial=0)):
        plane = np.zeros(len(block_offsets), f"V{_PLANE_BYTES}")
        has_plane = header["width"] > bit
        plane[has_plane] = _overlapping_view(data, plane.dtype)[
            _bit_plane_offset(block_offsets[has_plane], bit)
        ]
        values |= np.unpackbits(plane.view(np.uint8), bitorder="little").reshape(
            values.shape
        ) * np.uint32(1 << bit)

    block_idx, exception_offsets, high_bytes = _locate_exceptions(header, block_offsets)
    high_bits = np.zeros(len(exception_offsets), np.uint32)
    for byte in range(high_bytes.max(initial=0)):
        high_bits[high_bytes > byte] |= (
            data[exception_offsets[high_bytes > byte] + 1 + byte].astype(np.uint32)
            << 8 * byte
        )
    values[block_idx, data[exception_offsets]] |= (
        high_bits << header["width"][block_idx]
    )
    return (values + header["base"][:, None]).ravel()


def _choose_frames(blocks: np.ndarray, percentile: float) -> np.ndarray:
    sorted_blocks = np.sort(blocks, axis=1)
    deltas = sorted_blocks - sorted_blocks[:, :1]
    widths = _bit_length(
        deltas[:, max(math.ceil(percentile / 100 * BLOCK_VALUES), 1) - 1]
    )
    extra_bits = _bit_length(deltas[:, -1]) - widths
    num_exceptions = (deltas > (1 << widths[:, None]) - 1).sum(axis=1)
    high_bytes = -(-extra_bits // 8)
    is_patched = num_exceptions * (1 + high_bytes) < _PLANE_BYTES * extra_bits
    fields = [
        sorted_blocks[:, 0],
        widths + extra_bits * ~is_patched,
        num_exceptions * is_patched,
        high_bytes * is_patched,
    ]
    return np.asarray(np.rec.fromarrays(fields, dtype=_HEADER_DTYPE))


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.int64)


def _overlapping_view(data: np.ndarray, dtype: np.dtype) -> np.ndarray:
    """Return a strided view of ``data`` with one ``dtype`` item starting at every byte offset."""
    return np.ndarray((len(data) - dtype.itemsize + 1,), dtype, data, strides=(1,))


def _bit_plane_offset(block_offsets: np.ndarray, bit: int | np.ndarray) -> np.ndarray:
    return block_offsets + _HEADER_DTYPE.itemsize + _PLANE_BYTES * bit


def _locate_exceptions(header: np.ndarray, block_offsets: np.ndarray) -> tuple:
    """Return the block index, byte offset and number of high bytes of every exception."""
    counts = header["exceptions"].astype(np.int64)
    block_idx = ragged.parent_indices(counts)
    widths, high_bytes = (
        header[field][block_idx].astype(np.int64) for field in ("width", "high_bytes")
    )
    return (
        block_idx,
        _bit_plane_offset(block_offsets[block_idx], widths)
        + ragged.concat_ranges(0, counts) * (1 + high_bytes),
        high_bytes,
    )
