"""Stream VByte (Lemire, Kurz and Rupp, 2018): one to four bytes per integer, with lengths in a separate stream.

Each control byte stores the byte length minus one of four values, two bits each, starting at the least significant
bits. The data stream stores the values in little-endian order with their high-order zero bytes dropped.
"""

from __future__ import annotations

import numpy as np

_SHIFTS = np.array([0, 2, 4, 6], np.uint8)

# Lookup table from control byte to a mask of which of the 16 bytes of its four 32-bit values are stored.
_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None] >> _SHIFTS & 3)[:, :, None]
).reshape(256, 16)


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode unsigned 32-bit integers and return the control bytes and data bytes."""
    values = np.ascontiguousarray(values, "<u4")
    length_codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    for width in (1, 2, 3):
        length_codes[: len(values)] += values >= 256**width
    control = sum(
        length_codes[offset::4] << shift for offset, shift in enumerate(_SHIFTS)
    )
    return (
        control.tobytes(),
        values.view(np.uint8)[_decode_byte_mask(control, len(values))].tobytes(),
    )


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode ``count`` integers written by :func:`encode`. Raise :class:`ValueError` on a stream length mismatch."""
    byte_mask = _decode_byte_mask(np.frombuffer(control, np.uint8), count)
    if len(control) != -(-count // 4) or np.count_nonzero(byte_mask) != len(data):
        raise ValueError("control and data bytes do not fit the number of values")
    values = np.zeros(4 * count, np.uint8)
    values[byte_mask] = np.frombuffer(data, np.uint8)
    return values.view("<u4")


def _decode_byte_mask(control: np.ndarray, count: int) -> np.ndarray:
    return _BYTE_MASKS.take(control, axis=0).ravel()[: 4 * count]
