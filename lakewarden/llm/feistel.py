"""Keyed permutations over integer domains of any size, built from a Feistel network."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

_ROUNDS = 10

# Long strings are permuted in blocks because the cost is quadratic in the input length.
_BLOCK = 256


@dataclass(frozen=True)
class Permutation:
    """A keyed cyclic permutation that advances values by `step`. A step of -1 inverts the default.

    Each value is encrypted, incremented by `step` and decrypted. This forms a single cycle over
    the domain, so no value is ever its own pseudonym.
    """

    key: bytes
    step: int = 1

    def number(self, value: int, domain_size: int, tweak: str) -> int:
        """Permute an integer in [0, `domain_size`). Each `tweak` selects an independent permutation."""
        encrypted = self._cipher(value, domain_size, tweak, forward=True)
        return self._cipher(
            (encrypted + self.step) % domain_size, domain_size, tweak, forward=False
        )

    def choices(
        self,
        symbols: Sequence,
        alphabets: Sequence[Sequence],
        tweak: str,
        is_valid: Callable[[list], bool] = lambda _: True,
    ) -> list:
        """Permute a sequence with one symbol per alphabet, cycle-walking until `is_valid` passes."""
        value = 0
        domain_size = math.prod(map(len, alphabets))
        for symbol, alphabet in zip(symbols, alphabets):
            value = value * len(alphabet) + alphabet.index(symbol)
        while True:
            value = quotient = self.number(value, domain_size, tweak)
            permuted = []
            for alphabet in reversed(alphabets):
                quotient, index = divmod(quotient, len(alphabet))
                permuted.insert(0, alphabet[index])
            if is_valid(permuted):
                return permuted

    def in_blocks(
        self, value: str, tweak: str, permute: Callable[[str, str], str]
    ) -> str:
        """Apply `permute(block, tweak)` to each block of a string of any length.

        Each block's tweak is chained from all preceding plaintext, so repeated blocks produce
        different output.
        """
        permuted_blocks = []
        for start in range(0, len(value), _BLOCK):
            block = value[start : start + _BLOCK]
            permuted_blocks.append(permute(block, tweak))
            plaintext = block if self.step > 0 else permuted_blocks[-1]
            tweak = hashlib.sha256(f"{tweak}/{plaintext}".encode()).hexdigest()
        return "".join(permuted_blocks)

    def _cipher(self, value: int, domain_size: int, tweak: str, forward: bool) -> int:
        """Run a Feistel network over a square domain, cycle-walking until below `domain_size`."""
        modulus = math.isqrt(domain_size - 1) + 1
        keyed_hash = hashlib.shake_256(
            hashlib.sha256(self.key).digest() + f"{tweak}/{domain_size:x}/".encode()
        )

        def round_function(round_idx: int, half: int) -> int:
            state = keyed_hash.copy()
            state.update(b"%d/%x" % (round_idx, half))
            return int.from_bytes(state.digest(modulus.bit_length() // 8 + 16), "big")

        while True:
            left, right = divmod(value, modulus)
            for round_idx in range(_ROUNDS):
                if forward:
                    left, right = (
                        right,
                        (left + round_function(round_idx, right)) % modulus,
                    )
                else:
                    left, right = (
                        right - round_function(_ROUNDS - 1 - round_idx, left)
                    ) % modulus, left
            value = left * modulus + right
            if value < domain_size:
                return value
