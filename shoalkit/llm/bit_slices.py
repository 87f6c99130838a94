"""Arithmetic on bit-sliced integers (Rinfret, O'Neil and O'Neil, 2001).

An integer column is stored in two's complement as one bitmap per bit position. The last array axis indexes the
words of a bitmap, and the second-to-last the bit positions, least significant first, so one machine operation
processes 64 rows. All arithmetic is modulo 2 ** (number of slices), which is exact whenever the final value fits.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

from shoalkit.functions.arrays import concat_ranges

WORD_BITS = 64


def to_bitmap(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis of ``flags`` into zero-padded 64-bit words."""
    packed = np.packbits(flags, axis=-1, bitorder="little")
    words = np.zeros((*packed.shape[:-1], -(-packed.shape[-1] // 8)), np.uint64)
    words.view(np.uint8)[..., : packed.shape[-1]] = packed
    return words


def signed_width(values: np.ndarray) -> int:
    """Return the number of bits needed to represent all ``values``, including the sign bit."""
    return max(int(values.max(initial=0)), ~int(values.min(initial=0))).bit_length() + 1


def to_slices(columns: np.ndarray) -> np.ndarray:
    """Convert each row of an integer matrix to bit slices."""
    return np.stack(
        [to_bitmap(columns >> bit & 1 == 1) for bit in range(signed_width(columns))],
        axis=1,
    )


def resize_slices(slices: np.ndarray, width: int) -> np.ndarray:
    """Resize to ``width`` slices, sign-extending when widening."""
    return slices.take(np.arange(width), axis=-2, mode="clip")


def shift_left(slices: np.ndarray, num_bits: int) -> np.ndarray:
    """Multiply the values by ``2 ** num_bits``."""
    if not num_bits:
        return slices
    result = np.zeros_like(slices)
    result[..., num_bits:, :] = slices[..., :-num_bits, :]
    return result


def add(left: np.ndarray, right: np.ndarray, subtract: bool = False) -> np.ndarray:
    """Add or subtract two bit-sliced columns with a ripple-carry adder."""
    right, carry = (~right, ~np.uint64(0)) if subtract else (right, np.uint64(0))
    total, both_set = left ^ right, left & right
    for bit in range(total.shape[-2]):
        next_carry = both_set[..., bit, :] | total[..., bit, :] & carry
        total[..., bit, :] ^= carry
        carry = next_carry
    return total


def carry_save_sum(terms: Iterable[np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """Sum columns with a carry-save adder, so carries propagate only once. Overwrites the input arrays."""
    total, carries, both_set = np.zeros((3, *shape), np.uint64)
    for term in terms:
        np.bitwise_and(total, carries, out=both_set)
        carries ^= total
        np.bitwise_xor(carries, term, out=total)
        term &= carries
        np.bitwise_or(both_set[..., :-1, :], term[..., :-1, :], out=carries[..., 1:, :])
        carries[..., 0, :] = 0
    return add(total, carries)


def build_multiples_table(slices: np.ndarray, num_bits: int) -> np.ndarray:
    """Precompute a column times every signed ``num_bits``-bit factor, indexed by the factor (even if negative)."""
    table = np.zeros((1, *slices.shape), np.uint64)
    for bit in range(num_bits):
        table = np.concatenate(
            [table, add(table, shift_left(slices, bit), subtract=bit == num_bits - 1)]
        )
    return table


def _count(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)


def _first_set_bits(
    bitmaps: np.ndarray, limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bitmap index and bit position of the first ``limits[i]`` set bits of each bitmap ``i``."""
    counts = np.bitwise_count(bitmaps).astype(np.int64)
    num_selected = np.clip(
        limits[:, None] - (counts.cumsum(axis=1) - counts), 0, counts
    )
    bitmap_idx, word_idx = np.nonzero(num_selected)
    counts = counts[bitmap_idx, word_idx]
    num_selected = num_selected[bitmap_idx, word_idx]
    set_bits = np.flatnonzero(
        np.unpackbits(bitmaps[bitmap_idx, word_idx].view(np.uint8), bitorder="little")
    )
    entry_idx, bit_idx = np.divmod(
        set_bits[concat_ranges(counts.cumsum() - counts, num_selected)], WORD_BITS
    )
    return bitmap_idx[entry_idx], word_idx[entry_idx] * WORD_BITS + bit_idx


def top_k_rows(
    columns: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the column and row indices of each column's top ``k`` values among the rows in its ``eligible`` bitmap.

    Slices are scanned from the sign bit down, classifying rows as confirmed, tied at the cutoff, or eliminated. Rows
    still tied after the last slice equal the k-th value, and fill the remaining slots in row order.
    """
    confirmed = np.zeros_like(eligible)
    tied = eligible
    for bit in reversed(range(columns.shape[1])):
        is_higher = ~columns[:, bit] if bit == columns.shape[1] - 1 else columns[:, bit]
        greater = tied & is_higher
        fits = (_count(confirmed | greater) <= k)[:, None]
        confirmed = np.where(fits, confirmed | greater, confirmed)
        tied = np.where(fits, tied ^ greater, greater)
    selected = _first_set_bits(confirmed, _count(confirmed)), _first_set_bits(
        tied, k - _count(confirmed)
    )
    return tuple(map(np.concatenate, zip(*selected)))


def values_at(
    columns: np.ndarray, column_idx: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    """Decode the integers at the given (column, row) index pairs."""
    word_idx, bit_idx = np.divmod(row_idx, WORD_BITS)
    place_values = 1 << np.arange(columns.shape[1])
    place_values[-1:] *= -1
    return (
        columns[column_idx, :, word_idx].view(np.int64) >> bit_idx[:, None] & 1
    ) @ place_values
