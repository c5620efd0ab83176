"""Deterministic pseudorandom values derived from a row key."""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32


@dataclass(frozen=True)
class DeterministicRandom:
    """Generates pseudorandom values by hashing a seed, the ``key`` expression and a tag.

    Unlike ``rand(seed)``, the values are stable across repartitioning and task retries. The same
    tag reproduces a value; different tags give independent values.
    """

    seed: int
    key: str

    def _bits(self, tag: str) -> str:
        return f"xxhash64({crc32(f'{self.seed} {tag}'.encode())}L, {self.key})"

    def below(self, tag: str, bound: str | int) -> str:
        """Return an expression for a pseudorandom integer in ``[0, bound)``."""
        return f"pmod({self._bits(tag)}, {bound})"
