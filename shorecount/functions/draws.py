"""Deterministic random numbers seeded only by a key, reproducible across tasks and retries."""

import numpy as np

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on unsigned 64-bit values that mixes all bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def keyed_normals(keys: np.ndarray, num_draws: int) -> np.ndarray:
    """Generate a row of independent standard normal draws for each 64-bit key.

    Each (key, counter) pair is hashed to two uniforms, which Box-Muller turns into two normals.
    """
    counters = np.arange(1, (num_draws + 1) // 2 + 1, dtype=np.uint64) * _GOLDEN_GAMMA
    bits = splitmix64_mix(keys.view(np.uint64)[:, None] + counters).view(np.uint32)
    uniforms = (bits.astype(np.float32) + 0.5) * np.float32(2**-32)
    radius = np.sqrt(-2 * np.log(uniforms[:, ::2]))
    angle = 2 * np.pi * uniforms[:, 1::2]
    return np.hstack([radius * np.cos(angle), radius * np.sin(angle)], dtype=float)[
        :, :num_draws
    ]


def keyed_poissons(keys: np.ndarray, num_draws: int) -> np.ndarray:
    """Generate a row of independent Poisson draws with mean 1 for each 64-bit key."""
    counters = np.arange(1, num_draws + 1, dtype=np.uint64) * _GOLDEN_GAMMA
    uniforms = (
        splitmix64_mix(keys.view(np.uint64)[:, None] + counters) >> 11
    ) * 2.0**-53
    pmf = np.exp(-1) / np.cumprod([1.0, *range(1, 18)])
    return np.searchsorted(np.cumsum(pmf), uniforms, "right")
