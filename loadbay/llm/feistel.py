"""Format-preserving encryption over any finite domain: a cycle-walking Feistel network (Black and Rogaway, 2002)."""

import hashlib
import hmac
import math
from collections.abc import Callable, Sequence

_NUM_ROUNDS = 10


class FeistelCipher:
    """Maps each value to its successor, or its predecessor with ``step=-1``, in a keyed cycle over the whole domain.

    A value is encrypted, incremented and decrypted. Unlike plain encryption, this never maps a value to itself, even
    in small domains.
    """

    def __init__(self, key: bytes, step: int = 1):
        self._key, self._step = key, step

    def _move(self, rank: int, domain_size: int, tweak: str) -> int:
        subkey = hmac.digest(self._key, f"{tweak}/{domain_size:x}".encode(), "sha256")
        half_bits = max(1, ((domain_size - 1).bit_length() + 1) // 2)
        mask = (1 << half_bits) - 1
        half_bytes = (half_bits + 7) // 8

        def cycle_walk(value: int, rounds: range) -> int:
            while True:
                left, right = value >> half_bits, value & mask
                for round_num in rounds:
                    digest = hashlib.shake_256(
                        subkey + bytes([round_num]) + right.to_bytes(half_bytes)
                    ).digest(half_bytes)
                    left, right = right, left ^ int.from_bytes(digest) & mask
                if (value := right << half_bits | left) < domain_size:
                    return value

        return cycle_walk(
            (cycle_walk(rank, range(_NUM_ROUNDS)) + self._step) % domain_size,
            range(_NUM_ROUNDS)[::-1],
        )

    def permute(
        self,
        symbols: Sequence,
        alphabets: Sequence[Sequence],
        tweak: str,
        is_valid: Callable[[list], object] = bool,
    ) -> list:
        """Map ``symbols`` to another sequence over the same per-position alphabets that satisfies ``is_valid``.

        The input must also satisfy ``is_valid``. Each ``tweak`` selects a separate permutation.
        """
        rank = 0
        domain_size = math.prod(map(len, alphabets))
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            rank = rank * len(alphabet) + alphabet.index(symbol)
        while True:
            quotient = rank = self._move(rank, domain_size, tweak)
            permuted = []
            for alphabet in reversed(alphabets):
                quotient, index = divmod(quotient, len(alphabet))
                permuted.append(alphabet[index])
            if is_valid(permuted := permuted[::-1]):
                return permuted
