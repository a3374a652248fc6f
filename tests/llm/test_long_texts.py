"""Test that processing text in slices preserves results and bounds memory usage per character."""

from __future__ import annotations

import tracemalloc
from random import Random
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from siteseer.llm import texts
from siteseer.llm.language import BUCKET_BITS, Ngrams, text_margins
from siteseer.llm.quality import describe_lines
from siteseer.llm.texts import TextBatch, is_unspaced, is_visible
from tests.llm.support import prose

WEIGHTS = (
    np.random.default_rng(0).integers(-9, 9, (1 << BUCKET_BITS, 3)).astype(np.float32)
)

KERNELS = {
    "words": lambda strings: TextBatch(strings).words(is_visible),
    "unspaced words": lambda strings: TextBatch(strings).words(
        str.isalnum, is_unspaced
    ),
    "lines": describe_lines,
    "n-grams": lambda strings: (Ngrams(strings).buckets, Ngrams(strings).offsets),
    "margins": lambda strings: text_margins(strings, WEIGHTS),
}


@pytest.mark.parametrize("kernel", KERNELS)
@given(
    st.lists(st.text("aAbé1. \n中😀", max_size=25), min_size=1, max_size=4),
    st.integers(1, 9),
)
@settings(deadline=None, max_examples=60)
def test_results_are_independent_of_slice_size(kernel, strings, slice_chars):
    unsliced = KERNELS[kernel](strings)
    with patch.object(texts, "SLICE_CHARS", slice_chars):
        sliced = KERNELS[kernel](strings)
    for unsliced_array, sliced_array in zip(unsliced, sliced, strict=True):
        np.testing.assert_array_equal(unsliced_array, sliced_array)


@pytest.mark.parametrize(
    ("kernel", "bytes_per_char"), [("words", 7), ("lines", 12), ("margins", 3)]
)
def test_peak_memory_per_character_is_bounded_for_long_text(kernel, bytes_per_char):
    text = (prose(Random(0), 100) + "\n") * 4000
    tracemalloc.start()
    try:
        with patch.object(texts, "SLICE_CHARS", 1 << 15):
            KERNELS[kernel]([text])
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < bytes_per_char * len(text)
