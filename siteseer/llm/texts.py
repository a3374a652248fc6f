"""Represent a batch of texts as arrays of code points for vectorized processing.

Processing takes tens of bytes of memory per character, so it runs one slice at a time. State is carried across slice
boundaries, which makes the result independent of where the batch is split.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from siteseer.llm.arrays import ODD_MULTIPLIER, splitmix64, lengths_to_offsets

SLICE_CHARS = 1 << 20

# Unicode character name prefixes of the scripts that do not separate words with spaces.
_UNSPACED_SCRIPT_PREFIXES = (
    *(
        "CJK ",
        "IDEOGRAPHIC ",
        "HIRAGANA ",
        "KATAKANA",
        "HALFWIDTH KATAKANA",
        "BOPOMOFO ",
        "YI ",
    ),
    *(
        "THAI ",
        "LAO ",
        "KHMER ",
        "MYANMAR ",
        "TAI ",
        "NEW TAI ",
        "JAVANESE ",
        "BALINESE ",
    ),
)


class HashedWords(NamedTuple):
    """The words of a batch: case-insensitive 64-bit hashes, start positions, and the word offset of each text."""

    hashes: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray


def is_visible(char: str) -> bool:
    return not char.isspace()


def is_unspaced(char: str) -> bool:
    return unicodedata.name(char, "").startswith(_UNSPACED_SCRIPT_PREFIXES)


def casefold_code(char: str) -> int:
    """Return a positive, case-insensitive integer code for a character."""
    return ord(char.lower()[0]) + 1


class CharSlice:
    """The code points (``codes``) of up to ``SLICE_CHARS`` characters of a batch, beginning at ``start``."""

    def __init__(self, batch: str, start: int) -> None:
        self.start = start
        self.codes = np.frombuffer(
            batch[start : start + SLICE_CHARS].encode("utf-32-le"), "<u4"
        ).astype(np.intp)
        non_ascii_codes = np.flatnonzero(np.bincount(self.codes[self.codes > 127]))
        self._alphabet = [*range(128), *non_ascii_codes.tolist()]

    def map_chars(self, func: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map every character through a lookup table, calling ``func`` once per distinct character."""
        lookup_table = np.zeros(self._alphabet[-1] + 1, dtype)
        lookup_table[self._alphabet] = [func(chr(code)) for code in self._alphabet]
        return lookup_table.take(self.codes)

    def within(self, offsets: np.ndarray) -> np.ndarray:
        """Convert batch offsets to slice offsets, clipping them so that ranges outside the slice become empty."""
        return np.clip(offsets - self.start, 0, len(self.codes))


def _polynomial_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the polynomial hash of each segment of ``values``, from one start to the next."""
    # Evaluate a single polynomial over all values. Dividing a segment's terms by the power at its start makes its hash
    # independent of its position.
    powers = np.cumprod(np.full(len(values), ODD_MULTIPLIER))
    inverse_powers = powers[len(values) - 1 - starts] * np.uint64(
        pow(int(ODD_MULTIPLIER), -len(values), 2**64)
    )
    powers *= values
    return np.add.reduceat(powers, starts) * inverse_powers


class TextBatch:
    """A batch of concatenated texts. Each is terminated by a newline, which counts as part of that text."""

    def __init__(self, texts: Sequence[str]) -> None:
        self.offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        self._batch = "\n".join([*texts, ""])
        self._first = CharSlice(self._batch, 0)

    def slices(self) -> Iterator[CharSlice]:
        yield self._first
        for start in range(SLICE_CHARS, len(self._batch), SLICE_CHARS):
            yield CharSlice(self._batch, start)

    def words(
        self,
        is_word_char: Callable[[str], bool],
        is_standalone: Callable[[str], bool] | None = None,
    ) -> HashedWords:
        """Tokenize and hash the maximal runs of characters matching ``is_word_char``, which must reject newlines.

        A character that also matches ``is_standalone`` forms a single-character word.
        """
        hash_chunks = [np.zeros(0, np.uint64)]
        starts = [np.zeros(0, np.intp)]
        ends_in_word = False
        for char_slice in self.slices():
            values = char_slice.map_chars(
                lambda char: casefold_code(char) if is_word_char(char) else 0, np.uint64
            )
            is_word_start = values != 0
            is_joinable = (
                is_word_start
                if is_standalone is None
                else is_word_start & ~char_slice.map_chars(is_standalone, bool)
            )
            continues_word = ends_in_word and is_joinable[0]
            ends_in_word = is_joinable[-1:].any()
            is_word_start[1:] &= ~(is_joinable[1:] & is_joinable[:-1])
            local_starts = np.flatnonzero(is_word_start)
            hashes = _polynomial_hashes(values, local_starts)
            if continues_word:
                hash_chunks[-1][-1:] += hashes[:1] * np.uint64(
                    pow(
                        int(ODD_MULTIPLIER),
                        char_slice.start - int(starts[-1][-1]),
                        2**64,
                    )
                )
                hashes = hashes[1:]
                local_starts = local_starts[1:]
            if len(local_starts):
                hash_chunks.append(hashes)
                starts.append(local_starts + char_slice.start)
        for hashes in hash_chunks:
            hashes[:] = splitmix64(hashes)
        starts = np.concatenate(starts)
        return HashedWords(
            np.concatenate(hash_chunks), starts, np.searchsorted(starts, self.offsets)
        )
