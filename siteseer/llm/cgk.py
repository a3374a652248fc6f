"""Edit-distance search using the CGK embedding (Chakraborty, Goldenberg and Koucky, 2016).

A random walk copies the symbol at its pointer to the output, then advances or stays based on a random bit derived from
the step and the symbol. Walks over similar sequences resynchronise after an edit, so a small edit distance becomes a
small Hamming distance, which locality-sensitive hashing (LSH) of sampled coordinates detects (Zhang and Zhang, 2017).
Symbols are 64-bit word hashes, so each coordinate carries many bits and a key needs only a few coordinates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np

from siteseer.llm.arrays import ODD_MULTIPLIER

PAD = np.uint64(0)
KEYS_PER_WALK = 8
COORDINATES_PER_KEY = 3
_SIZE_STEP = 1.5


def window_size(length: int) -> int:
    """Return the window size for a sequence length, bucketed geometrically so that similar lengths share a size."""
    return min(
        length, math.ceil(_SIZE_STEP ** math.floor(math.log(length, _SIZE_STEP)))
    )


def embed(
    symbols: np.ndarray, starts: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    """Return the CGK embeddings from each start position, indexed as ``[step, walk, start]``.

    ``multipliers[step, walk]`` must be odd. ``symbols`` must end with ``PAD``, which is repeated past the end.
    """
    pointers = np.tile(starts, (multipliers.shape[1], 1))
    output = np.empty((len(multipliers), *pointers.shape), np.uint64)
    for step_output, step_multipliers in zip(output, multipliers, strict=True):
        symbols.take(pointers, mode="clip", out=step_output)
        pointers += (step_output * step_multipliers[:, None]).view(np.int64) < 0
    return output


class LshRepetition:
    """One LSH repetition: independent random walks and their sampled coordinates for each window size."""

    def __init__(
        self, sizes: Sequence[int], rng: np.random.Generator, num_walks: int = 4
    ) -> None:
        # A walk takes two steps per symbol on average.
        self._coins = rng.integers(
            0, 2**64, (2 * max(sizes), num_walks), np.uint64
        ) | np.uint64(1)
        shape = (COORDINATES_PER_KEY, num_walks, KEYS_PER_WALK)
        self._coordinates = {size: rng.integers(0, 2 * size, shape) for size in sizes}
        self._salts = {
            size: rng.integers(0, 2**64, (*shape[1:], 1), np.uint64) for size in sizes
        }

    def keys(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each window size with its LSH keys ``[table, start]``. Keys that sample padding are set to ``PAD``."""
        embeddings = embed(symbols, starts, self._coins)
        walk_ids = np.arange(embeddings.shape[1])[:, None]
        for size, coordinates in self._coordinates.items():
            keys, in_bounds = self._salts[size], True
            for steps in coordinates:
                sampled = embeddings[steps, walk_ids]
                keys = (keys + sampled) * ODD_MULTIPLIER
                in_bounds = in_bounds & (sampled != PAD)
            yield size, (keys * in_bounds).reshape(-1, len(starts))


def find_best_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to a substring of ``text``, and the first such match's end.

    Uses the bit-vector algorithm of Myers (1999), with the usual notation: ``vp``/``vn`` and ``hp``/``hn`` are the
    positive/negative vertical and horizontal deltas, and ``d0`` marks the zero diagonal deltas.
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vp, vn, distance = full_mask, 0, len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        d0 = ((match_mask & vp) + vp ^ vp) | match_mask | vn
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance += bool(hp & high_bit) - bool(hn & high_bit)
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = hp << 1 & d0 & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best
