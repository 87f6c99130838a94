"""Exact pattern matching using number-theoretic transforms (NTT).

A pattern matches where its sum of squared differences from the text is 0. That sum equals the pattern's sum of
squares, plus a sliding sum of the text's squares, minus twice their cross-correlation. The cross-correlation is a
convolution, which an NTT (a Fourier transform modulo a prime) computes without rounding error.
"""

from __future__ import annotations

import itertools

import numpy as np

# Primes below 2**32, so that products fit in 64 bits, with roots of unity for every power of two up to 2**27.
PRIMES = (3 * 2**30 + 1, 13 * 2**28 + 1, 29 * 2**27 + 1)


def _twiddle_factors(size: int, prime: int) -> np.ndarray:
    """Return the first ``size`` / 2 powers of a root of unity of order ``size``."""
    if (prime - 1) % size:
        raise ValueError(f"there is no transform of length {size} modulo {prime}")
    non_residue = next(
        base for base in itertools.count(2) if pow(base, prime // 2, prime) != 1
    )
    root = pow(non_residue, (prime - 1) // size, prime)
    powers = np.ones(1, np.uint64)
    while len(powers) < size // 2:
        powers = np.append(powers, powers * pow(root, len(powers), prime) % prime)
    return powers


def _reduced(values: np.ndarray, prime: int) -> np.ndarray:
    # In NumPy, floor division by a constant is much faster than modulo.
    return values - values // prime * prime


def transform(columns: np.ndarray, prime: int) -> np.ndarray:
    """Compute the NTT of each column of unsigned residues (Stockham ordering). The length must be a power of two."""
    size = len(columns)
    twiddles = _twiddle_factors(len(columns), prime)
    spectra = columns.reshape(1, -1)
    while len(spectra) < size:
        even, odd = np.split(spectra, 2, axis=1)
        odd = _reduced(odd * twiddles[:: size // (2 * len(spectra)), None], prime)
        spectra = np.concatenate([even + odd, even + prime - odd])
        # Subtracting the prime from a smaller unsigned value wraps around, so the minimum is the residue.
        np.minimum(spectra, spectra - prime, out=spectra)
    return spectra


def squared_differences(
    patterns: np.ndarray, windows: np.ndarray, prime: int
) -> np.ndarray:
    """Compute each pattern column's sum of squared differences at every offset in its window, modulo ``prime``."""
    length = len(patterns)
    size = 1 << (len(windows) - 1).bit_length()

    def pad_and_transform(columns: np.ndarray) -> np.ndarray:
        padded = np.zeros((size, columns.shape[1]), np.uint64)
        padded[: len(columns)] = columns
        return transform(padded, prime)

    # Transforming twice reverses a sequence and multiplies it by its length.
    raw_conv = transform(
        _reduced(pad_and_transform(patterns[::-1]) * pad_and_transform(windows), prime),
        prime,
    )
    cross_terms = _reduced(
        raw_conv[-np.arange(length - 1, len(windows))]
        * (-2 * pow(size, -1, prime) % prime),
        prime,
    )
    prefix_squares = np.cumulative_sum(
        _reduced(windows * windows, prime), axis=0, include_initial=True
    )
    pattern_squares = _reduced(patterns * patterns, prime).sum(axis=0)
    return _reduced(
        pattern_squares
        + prefix_squares[length:]
        - prefix_squares[:-length]
        + cross_terms,
        prime,
    )


def find_occurrences(
    patterns: np.ndarray, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset and column of every match of a pattern in its window. Symbols must be integers in [0, 2**31).

    Primes are used until their product exceeds any possible sum, so a sum divisible by all of them must be 0.
    """
    patterns = patterns.astype(np.uint64)
    windows = windows.astype(np.uint64)
    max_sum = len(patterns) * int(max(patterns.max(), windows.max())) ** 2
    matches = np.ones((len(windows) - len(patterns) + 1, patterns.shape[1]), dtype=bool)
    for prime in PRIMES:
        if max_sum and len(active := np.flatnonzero(matches.any(axis=0))):
            matches[:, active] &= (
                squared_differences(patterns[:, active], windows[:, active], prime) == 0
            )
            max_sum //= prime
    return np.nonzero(matches)
