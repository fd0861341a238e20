"""Vectorized hashing and hash table lookups on NumPy arrays."""

import numpy as np

# SplitMix64 constants: the generator's increment and the two multipliers of its finalizer.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to pseudorandom 64-bit values using SplitMix64."""
    mixed = values.astype(np.uint64) + np.uint64(_GOLDEN_GAMMA)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ``values[start:end]``. The cost is independent of span length."""
    powers = np.cumprod(np.full(len(values) + 1, _GOLDEN_GAMMA, np.uint64))
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=prefix_sums[1:])
    # Scale each span's polynomial to start at the same power, then cancel that power with its modular inverse.
    inverse = np.uint64(pow(_GOLDEN_GAMMA, -len(values), 1 << 64))
    polynomials = (
        (prefix_sums[ends] - prefix_sums[starts])
        * powers[len(values) - starts]
        * inverse
    )
    return mix64(polynomials + (ends - starts).astype(np.uint64))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window by doubling. Apply :func:`mix64` before ordering hashes."""
    if len(values) < width:
        return np.empty(0, np.uint64)
    if width == 1:
        return values.astype(np.uint64, copy=False)
    if width % 2:
        return (
            window_hashes(values[:-1], width - 1) * np.uint64(_GOLDEN_GAMMA)
            + values[width - 1 :]
        )
    half_width = width // 2
    half_hashes = window_hashes(values, half_width)
    return (
        half_hashes[:-half_width] * np.uint64(pow(_GOLDEN_GAMMA, half_width, 1 << 64))
        + half_hashes[half_width:]
    )


class KeyIndex:
    """A vectorized open-addressing hash table that maps distinct 64-bit keys to their positions."""

    def __init__(self, keys: np.ndarray) -> None:
        self.missing = len(keys)
        self._keys = np.append(keys.astype(np.uint64), np.uint64(0))
        self._bits = (4 * len(keys) + 1).bit_length()
        self._slots = np.full(1 << self._bits, self.missing, np.int32)
        pending = np.arange(len(keys))
        slots = self._home(self._keys[:-1])
        while len(pending):
            is_free = self._slots[slots] == self.missing
            self._slots[slots[is_free]] = pending[is_free]
            is_collision = self._slots[slots] != pending
            pending = pending[is_collision]
            slots = self._next(slots[is_collision])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the position of each key, or ``missing`` (one past the last position) if it is not found."""
        keys = keys.astype(np.uint64, copy=False)
        slots = self._home(keys)
        positions = self._slots[slots]
        pending = np.flatnonzero(
            (positions != self.missing) & (self._keys[positions] != keys)
        )
        slots = slots[pending]
        while len(pending):
            slots = self._next(slots)
            positions[pending] = candidates = self._slots[slots]
            is_collision = (candidates != self.missing) & (
                self._keys[candidates] != keys[pending]
            )
            pending = pending[is_collision]
            slots = slots[is_collision]
        return positions

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(_GOLDEN_GAMMA)) >> np.uint64(64 - self._bits)).view(
            np.int64
        )

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._slots) - 1)
