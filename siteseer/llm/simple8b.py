"""Simple-8b encoding of token ids (Anh and Moffat, 2010), with escape values and a block index.

The top four bits of a 64-bit word select how many ids are packed into the other 60 bits, starting from the least
significant bit. An id of ``ESCAPE`` or more is written as ``ESCAPE`` and its excess goes to a second stream, encoded
the same way, so that one rare id does not increase the bit width of its neighbours. No word spans two blocks of
``BLOCK_SIZE`` ids, so encoding is vectorized across blocks and any range of blocks can be decoded independently.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from siteseer.llm.arrays import lengths_to_offsets

# Ids per word and bits per id, indexed by selector.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_BIT_WIDTHS = 60 // SELECTOR_COUNTS
BLOCK_SIZE = 480
ESCAPE = (1 << 15) - 1
MAGIC = b"S8B1"


class PackedStream(NamedTuple):
    """Bit-packed 64-bit words and the word offset of each block."""

    words: np.ndarray
    blocks: np.ndarray


def _select_densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return, for each start position, the selector that packs the most values without crossing a block boundary."""
    selectors = np.full(len(values), len(SELECTOR_COUNTS) - 1, np.uint8)
    remaining_in_block = np.resize(
        np.arange(BLOCK_SIZE, 0, -1, dtype=np.int16), len(values)
    )
    tail_size = len(values) % BLOCK_SIZE
    remaining_in_block[len(values) - tail_size :] -= BLOCK_SIZE - tail_size
    window_max, window = values.copy(), 1
    for count, width in zip(
        SELECTOR_COUNTS[-2::-1].tolist(),
        SELECTOR_BIT_WIDTHS[-2::-1].tolist(),
        strict=True,
    ):
        window_max[: window - count] = np.maximum(
            window_max[: window - count], window_max[count - window :]
        )
        fits = (window_max < 1 << width) & (remaining_in_block >= count)
        if not fits.any():
            break
        selectors -= fits
        window = count
    return selectors


def pack(values: np.ndarray) -> PackedStream:
    """Greedily pack unsigned 32-bit values into 64-bit words."""
    selectors = _select_densest_selectors(values)
    block_starts = np.arange(0, len(values), BLOCK_SIZE)
    is_word_start = np.zeros(len(values) + 1, bool)
    is_word_start[block_starts] = is_word_start[-1] = True
    cursors = block_starts
    while len(cursors):
        cursors = cursors + SELECTOR_COUNTS[selectors[cursors]]
        cursors = cursors[~is_word_start[cursors]]
        is_word_start[cursors] = True
    word_starts = np.flatnonzero(is_word_start[:-1])
    selectors = selectors[word_starts]
    words = np.empty(len(word_starts), "<u8")
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_indices = np.flatnonzero(selectors == selector)
        starts = word_starts[word_indices]
        packed = np.full(len(word_indices), selector << 60, np.uint64)
        for slot in range(
            SELECTOR_COUNTS[selector] if SELECTOR_BIT_WIDTHS[selector] else 0
        ):
            packed |= values[slot:].take(starts).astype(np.uint64) << np.uint64(
                slot * SELECTOR_BIT_WIDTHS[selector]
            )
        words[word_indices] = packed
    return PackedStream(
        words,
        np.append(np.searchsorted(word_starts, block_starts), len(words)).astype("<u4"),
    )


def unpack(stream: PackedStream, start: int, end: int) -> np.ndarray:
    """Return the values in ``[start, end)``, decoding only the blocks that contain them."""
    first_block = start // BLOCK_SIZE
    words = stream.words[
        stream.blocks[first_block] : stream.blocks[-(-end // BLOCK_SIZE)]
    ]
    selectors = (words >> 60).astype(np.intp)
    offsets = lengths_to_offsets(SELECTOR_COUNTS[selectors])
    values = np.zeros(offsets[-1], "<u4")
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_indices = np.flatnonzero(selectors == selector)
        width = int(SELECTOR_BIT_WIDTHS[selector])
        starts = offsets[word_indices]
        packed = words[word_indices]
        for slot in range(SELECTOR_COUNTS[selector] if width else 0):
            values[slot:][starts] = packed >> (slot * width) & (1 << width) - 1
    return values[start - first_block * BLOCK_SIZE : end - first_block * BLOCK_SIZE]


def encode(ids: np.ndarray) -> bytes:
    """Encode unsigned 32-bit ids as a self-contained, little-endian frame.

    The frame contains ``MAGIC``; the id, word and escape word counts (32 bits each); the words; the escape words; and
    three arrays of 32-bit offsets: the first word of each block, the first escape of each block, and the first escape
    word of each escape block. Each offset array ends with the total count.
    """
    escape_positions = np.flatnonzero(ids >= ESCAPE)
    inline = pack(np.minimum(ids, ESCAPE))
    excess = pack(ids[escape_positions] - ESCAPE)
    escape_offsets = np.searchsorted(
        escape_positions, np.arange(len(inline.blocks)) * BLOCK_SIZE
    ).astype("<u4")
    header = np.array([len(ids), len(inline.words), len(excess.words)], "<u4")
    return b"".join(
        [
            MAGIC,
            header,
            inline.words,
            excess.words,
            inline.blocks,
            escape_offsets,
            excess.blocks,
        ]
    )


def decode(
    frame: bytes | memoryview, start: int = 0, end: int | None = None
) -> np.ndarray:
    """Decode all ids in a frame, or only those in ``[start, end)``."""
    if bytes(frame[:4]) != MAGIC:
        raise ValueError("This is not a frame of Simple-8b token ids.")
    count, n_inline_words, n_excess_words = np.frombuffer(
        frame, "<u4", 3, offset=4
    ).tolist()
    end = count if end is None else end
    if not 0 <= start <= end <= count:
        raise IndexError(f"A frame of {count} ids has no range {start} to {end}.")
    words = np.frombuffer(frame, "<u8", n_inline_words + n_excess_words, offset=16)
    n_offsets = -(-count // BLOCK_SIZE) + 1
    index = np.frombuffer(frame, "<u4", offset=16 + words.nbytes)
    blocks, escape_offsets, excess_blocks = np.split(index, [n_offsets, 2 * n_offsets])
    start_block = start // BLOCK_SIZE
    end_block = -(-end // BLOCK_SIZE)
    ids = unpack(
        PackedStream(words[:n_inline_words], blocks),
        start_block * BLOCK_SIZE,
        min(end_block * BLOCK_SIZE, count),
    )
    excess = PackedStream(words[n_inline_words:], excess_blocks)
    ids[np.flatnonzero(ids == ESCAPE)] += unpack(
        excess, int(escape_offsets[start_block]), int(escape_offsets[end_block])
    )
    return ids[start - start_block * BLOCK_SIZE : end - start_block * BLOCK_SIZE]
