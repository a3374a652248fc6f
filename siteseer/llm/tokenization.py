"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import codecs
import json
import os
import re
from array import array
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from siteseer.llm.arrays import to_binary_array, from_binary_array, segment_ids

TOKEN_ID_DTYPE = "<u4"

# The split pattern of CLIP vocabularies. Like the byte-level pattern, it never merges a word with the text after it.
_WORD_SPLIT_REGEX = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# UTF-8 encoded Latin-1 letters with an optional leading space. Such a word is already NFC and is never split.
_PLAIN_WORD_PATTERN = re.compile(rb" ?(?:[A-Za-z]++|\xc3[^\x97\xb7])++")
# Byte-level vocabularies map printable Latin-1 bytes to themselves and the other bytes to code points from U+0100 up.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_ALPHABET = "".join(
    chr(256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _WordRules(NamedTuple):
    """The transformations that a normalizer and pre-tokenizer apply to a plain word before it reaches the model."""

    lower_case: bool
    drop_space: bool

    @classmethod
    def of(cls, config: dict) -> _WordRules | None:
        """Derive the rules from a tokenizer config, or return None if word-level encoding is not known to be safe.

        It is safe if splitting a text at :func:`_find_word_boundaries` and concatenating the ids of the segments
        gives the same result as encoding the whole text.
        """

        def get_steps(stage: dict | None, key: str) -> list[dict]:
            return [] if stage is None else stage.get(key, [stage])

        normalizers = get_steps(config["normalizer"], "normalizers")
        pre_tokenizers = get_steps(config["pre_tokenizer"], "pretokenizers")
        if (
            not pre_tokenizers
            or pre_tokenizers[-1]["type"] != "ByteLevel"
            or pre_tokenizers[-1]["add_prefix_space"]
        ):
            return None
        word_split = {
            "type": "Split",
            "pattern": {"Regex": _WORD_SPLIT_REGEX},
            "behavior": "Removed",
            "invert": True,
        }
        is_supported = (
            pre_tokenizers[:-1]
            == ([] if pre_tokenizers[-1].get("use_regex", True) else [word_split])
            and all(step in _LOCAL_NORMALIZERS for step in normalizers)
            and all(token["special"] for token in config["added_tokens"])
        )
        return (
            cls({"type": "Lowercase"} in normalizers, word_split in pre_tokenizers)
            if is_supported
            else None
        )

    def spell(self, word: bytes) -> str:
        word = word.lstrip() if self.drop_space else word
        word = word.decode().lower().encode() if self.lower_case else word
        return codecs.charmap_decode(word, "strict", _BYTE_ALPHABET)[0]


def _find_word_boundaries(utf8: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that no token spans: text boundaries and the word boundaries detectable from raw bytes."""
    is_alnum = ((utf8 | 0x20) - ord("a") < 26) | (utf8 - ord("0") < 10)
    is_punct = (utf8 - ord("!") < 94) & ~is_alnum
    is_alnum[1:] |= (utf8[:-1] == 0xC3) & (utf8[1:] | 0x20 != 0xB7)
    is_newline = utf8 == ord("\n")
    is_space = is_newline | (utf8 == ord(" "))
    # Non-ASCII whitespace starts with one of the bytes C2, E1, E2 or E3.
    is_visible = (utf8 > ord(" ")) & (utf8 != 0xC2) & (utf8 - 0xE1 > 2)
    is_visible[offsets[offsets < len(utf8)]] = False
    is_boundary = np.zeros(len(utf8) + 1, bool)
    is_boundary[1:-1] = (
        is_alnum[:-1] & (is_space | is_punct)[1:]
        | is_punct[:-1] & is_space[1:]
        | is_newline[:-1] & is_visible[1:]
    )
    is_boundary[:-2] |= is_space[:-1] & is_visible[1:]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class TextEncoder:
    """Encodes texts and appends ``end_id`` to each. The ids match those of the unmodified ``tokenizers`` library.

    By default, a special token's string inside a text is encoded as that token. With ``special_as_text`` it is
    treated as ordinary text instead, so that a document cannot inject a document boundary.

    Most words in a corpus are repeats, so each distinct word is tokenized once and up to ``cached_words`` results are
    cached. If that could change the ids for a vocabulary, whole texts are tokenized instead. The vocabulary file is
    read on the driver and serialized with this object.
    """

    def __init__(
        self,
        vocabulary_path: str,
        end_id: int,
        cached_words: int = 600_000,
        special_as_text: bool = False,
    ) -> None:
        self._definition = Path(vocabulary_path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        self._rules = _WordRules.of(config)
        self._special_as_text = special_as_text
        self._specials = "|".join(
            re.escape(token["content"]) for token in config["added_tokens"]
        )
        self.word_by_word = self._rules is not None
        self._end_id = end_id
        self._cached_words = cached_words
        self._cache: dict[bytes, bytes] = {}
        self._tokenizer: Tokenizer | None = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offset of each text. Texts must not be null."""
        utf8, offsets = from_binary_array(texts, np.uint8)
        bounds = (
            _find_word_boundaries(utf8, offsets)
            if self.word_by_word
            else np.unique(offsets)
        )
        if self.word_by_word and self._specials and not self._special_as_text:
            # Word boundaries would split a special token, so the few texts that contain one are tokenized whole.
            has_special = pc.match_substring_regex(
                texts, self._specials, ignore_case=True
            ).to_numpy(zero_copy_only=False)
            if has_special.any():
                bounds = np.union1d(
                    bounds[:-1][
                        ~has_special[segment_ids(np.searchsorted(bounds, offsets))]
                    ],
                    offsets,
                )
        segments = to_binary_array(utf8, bounds).dictionary_encode()
        encoded = self._encode_parts(
            segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, segment_offsets = from_binary_array(
            pa.array(encoded, pa.binary()).take(segments.indices), np.uint32
        )
        offsets = segment_offsets[np.searchsorted(bounds, offsets)]
        return np.insert(ids, offsets[1:], self._end_id).astype(
            TOKEN_ID_DTYPE, copy=False
        ), offsets + np.arange(len(offsets))

    def _encode_parts(self, segments: list[bytes]) -> list[bytes]:
        tokenizer = self._loaded()
        encoded = list(map(self._cache.get, segments))
        model = tokenizer.model
        for index in [index for index, ids in enumerate(encoded) if ids is None]:
            segment = segments[index]
            if self._rules is not None and _PLAIN_WORD_PATTERN.fullmatch(segment):
                # Fast path: calling the tokenizer's model directly halves the time per word.
                ids = [token.id for token in model.tokenize(self._rules.spell(segment))]
            else:
                ids = tokenizer.encode_batch_fast(
                    [segment.decode()], add_special_tokens=False
                )[0].ids
            encoded[index] = array("I", ids).tobytes()
            if len(self._cache) < self._cached_words and len(segment) <= 32:
                self._cache[segment] = encoded[index]
        return encoded

    def _loaded(self) -> Tokenizer:
        if self._tokenizer is None:
            # Avoid oversubscribing the CPU: Spark already runs a task on every core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
            self._tokenizer.encode_special_tokens = self._special_as_text
        return self._tokenizer
