"""Exact integer matrix multiplication at float32 speed, using a residue number system.

The matrices are multiplied modulo a few small primes. The residues are small enough that every
partial sum is an integer below 2**24, which float32 represents exactly regardless of summation
order. The Chinese remainder theorem then reconstructs the unique signed product.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

# The largest primes below 256. Their product is just under 2**63.
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211)

# Maximum number of residue products that float32 can sum without rounding, given that each
# residue is at most half a prime in magnitude.
_MAX_EXACT_TERMS = 2**24 // (PRIMES[0] // 2) ** 2


def longest(matrix: np.ndarray) -> float:
    """Return the maximum L2 norm of the rows, with a small margin for rounding error."""
    return float(np.linalg.norm(matrix.astype(np.float64), axis=1).max(initial=0)) * (
        1 + 1e-9
    )


def select_primes(bound: float) -> tuple[int, ...]:
    """Return the fewest primes that uniquely represent every integer from `-bound` to `bound`."""
    for count in range(2, len(PRIMES) + 1):
        if math.prod(PRIMES[:count]) > 2 * bound:
            return PRIMES[:count]
    raise OverflowError(
        f"inner products of up to {bound:.3g} are too large; use a coarser grid"
    )


def to_residues(matrix: np.ndarray, primes: Sequence[int]) -> np.ndarray:
    """Return one matrix of zero-centred residues per prime."""
    return np.stack(
        [((matrix + p // 2) % p - p // 2).astype(np.float32) for p in primes]
    )


def inner_products(
    left: np.ndarray, right: np.ndarray, primes: Sequence[int]
) -> np.ndarray:
    """Return the pairwise int64 inner products of the rows of two `to_residues` results.

    Garner's algorithm adds one prime at a time, so no intermediate value exceeds their product.
    """
    products = _matmul_modulo(left[0], right[0], primes[0])
    modulus = primes[0]
    for left_residues, right_residues, prime in zip(left[1:], right[1:], primes[1:]):
        delta = _modulo(
            _matmul_modulo(left_residues, right_residues, prime) - products, prime
        )
        products += modulus * _modulo(delta * pow(modulus, -1, prime), prime)
        modulus *= prime
    return products - modulus * (products > modulus // 2)


def _matmul_modulo(left: np.ndarray, right: np.ndarray, prime: int) -> np.ndarray:
    chunks = (
        slice(start, start + _MAX_EXACT_TERMS)
        for start in range(0, left.shape[1], _MAX_EXACT_TERMS)
    )
    return _modulo(
        sum((left[:, chunk] @ right[:, chunk].T).astype(np.int64) for chunk in chunks),
        prime,
    )


def _modulo(values: np.ndarray, prime: int) -> np.ndarray:
    # NumPy's floor division by a constant is several times faster than its modulo.
    return values - values // prime * prime
