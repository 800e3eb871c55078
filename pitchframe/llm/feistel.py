"""Keyed permutations of ``range(size)`` for any size, using a Feistel network and cycle walking."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

_ROUNDS = 10


@dataclass(frozen=True)
class KeyedPermutation:
    """A family of keyed permutations, one per tweak and domain size.

    Each permutation is a single cycle over its domain, ordered by the Feistel network, so it has no
    fixed points unless the domain has only one value. A ``step`` of -1 inverts a step of 1.
    """

    key: bytes = field(repr=False)
    step: int = 1

    @classmethod
    def from_secret(cls, secret: str | bytes, step: int = 1) -> KeyedPermutation:
        """Derive the key from a secret of any length."""
        if not secret:
            raise ValueError("the secret must not be empty")
        key_material = secret.encode() if isinstance(secret, str) else secret
        return cls(hashlib.blake2b(key_material, digest_size=32).digest(), step)

    def number(self, value: int, size: int, tweak: str) -> int:
        """Permute ``value`` within the range 0 to ``size - 1``."""
        network = _FeistelNetwork(self.key, size, tweak)
        return network.decipher((network.encipher(value) + self.step) % size)

    def symbols(
        self, symbols: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute a sequence as a mixed-radix number, with one alphabet per position."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.number(value, math.prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            value, index = divmod(value, len(alphabet))
            permuted.append(alphabet[index])
        return permuted[::-1]


class _FeistelNetwork:
    """A Feistel network whose domain is ``size`` rounded up to a perfect square.

    Uses cycle walking: an out-of-range result is re-encrypted until it is less than ``size``.
    """

    def __init__(self, key: bytes, size: int, tweak: str) -> None:
        self._size = size
        self._side = math.isqrt(size - 1) + 1
        self._keyed = hashlib.blake2b(f"{size}:{len(tweak)}:{tweak}".encode(), key=key)

    def encipher(self, value: int) -> int:
        while True:
            left, right = divmod(value, self._side)
            for round_index in range(_ROUNDS):
                left, right = (
                    right,
                    (left + self._mask(round_index, right)) % self._side,
                )
            if (value := left * self._side + right) < self._size:
                return value

    def decipher(self, value: int) -> int:
        while True:
            left, right = divmod(value, self._side)
            for round_index in reversed(range(_ROUNDS)):
                left, right = (right - self._mask(round_index, left)) % self._side, left
            if (value := left * self._side + right) < self._size:
                return value

    def _mask(self, round_index: int, half: int) -> int:
        hasher = self._keyed.copy()
        hasher.update(b"%d:%d" % (round_index, half))
        return int.from_bytes(hasher.digest())
