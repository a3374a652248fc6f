"""Detect and redact credentials using three fixed regex patterns and the names that literals are assigned to."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length

from siteseer.llm.assignments import parse_assignments
from siteseer.llm.tasks import apply_text_udf

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "literal", "propagated")
SECRETS_SCHEMA = "array<struct<kind string, start bigint, end bigint, score double>>"
_SECRETS_ARROW_TYPE = pa.list_(
    pa.struct(
        [
            ("kind", pa.string()),
            ("start", pa.int64()),
            ("end", pa.int64()),
            ("score", pa.float64()),
        ]
    )
)

_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX_PATTERN = re.compile(r"[0-9a-f]{24,}")

# How strongly a word, or two concatenated words, in an identifier indicates that it holds a credential.
SENSITIVE_WORDS = {
    **dict.fromkeys(
        [
            "password",
            "passwd",
            "passphrase",
            "secret",
            "apikey",
            "privatekey",
            "accesskey",
        ],
        1.0,
    ),
    **dict.fromkeys(
        ["pwd", "token", "credential", "credentials", "authorization", "bearer"], 0.9
    ),
    **dict.fromkeys(
        ["signingkey", "encryptionkey", "masterkey", "licensekey", "authkey"], 0.9
    ),
    **dict.fromkeys(["pass", "auth", "dsn", "connectionstring"], 0.7),
    **dict.fromkeys(["key", "salt", "cookie", "session"], 0.55),
}
# An identifier ending in one of these words holds metadata about a credential, not the credential itself.
METADATA_WORDS = frozenset(
    "count dir endpoint env expiry field file format header hint label length limit method name path policy prompt "
    "size timeout ttl type uri url".split()
)
_IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_PLACEHOLDER_PATTERN = re.compile(
    r"true|false|null|none|undefined|required|optional|string|changeme|example|placeholder|your[ _-].*"
    r"|pass|password|(.)\1*+|<.*>|\[.*\]|\{.*\}|%.*[%s]",
    re.IGNORECASE,
)
_WORD_OR_REFERENCE_PATTERN = re.compile(r"[^\W\d]++(?:\.[^\W\d]++)*+[.:!?]?")


class Secret(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def name_sensitivity(name: str) -> float:
    """Score from 0 to 1 how likely a variable or key with this name is to hold a credential."""
    words = [word.lower() for word in _IDENTIFIER_WORD_PATTERN.findall(name)]
    if not words or words[-1] in METADATA_WORDS:
        return 0.0
    return max(
        SENSITIVE_WORDS.get(word, 0.0)
        for word in [*words, *map(str.__add__, words, words[1:])]
    )


def score_secret_value(value: str, is_quoted: bool) -> float:
    """Score how much a literal resembles a credential, from 0 for a placeholder to 1 for 64 or more bits of entropy.

    An unquoted plain word scores low because it is more likely to be prose or a variable reference.
    """
    if len(value) < 4 or _PLACEHOLDER_PATTERN.fullmatch(value):
        return 0.0
    if not is_quoted and _WORD_OR_REFERENCE_PATTERN.fullmatch(value):
        return 0.3
    entropy_bits = sum(
        count * math.log2(len(value) / count) for count in Counter(value).values()
    )
    return min(1.0, 0.45 + 0.55 * entropy_bits / 64) * (
        0.6 if value.count(" ") > 1 else 1.0
    )


def _iter_pattern_matches(text: str) -> Iterator[tuple[str, re.Match[str], int]]:
    """Yield ``(kind, match, group)`` for each regex match, where ``group`` is the capture group of the credential."""
    if "=" in text or ":" in text:
        yield from (
            ("assign", match, 2)
            for match in _ASSIGNMENT_PATTERN.finditer(text)
            if len(match[2]) >= 6
        )
    yield from (("access", match, 0) for match in _ACCESS_KEY_PATTERN.finditer(text))
    yield from (("hex", match, 0) for match in _HEX_PATTERN.finditer(text))


def _find_assigned_secrets(text: str) -> Iterator[Secret]:
    """Score each literal using the most sensitive name it is assigned to, directly or through other variables."""
    if not any(
        marker in text for marker in ("=", ":", '("', "('", "</", "#define", "ENV")
    ):
        return
    assignments = parse_assignments(text, name_sensitivity)
    propagated_sensitivity = [0.0] * len(assignments)
    for i, (name, literals, sources) in reversed(list(enumerate(assignments))):
        direct_sensitivity = name_sensitivity(name)
        sensitivity = max(direct_sensitivity, propagated_sensitivity[i])
        for source in sources:
            propagated_sensitivity[source] = max(
                propagated_sensitivity[source], sensitivity
            )
        for start, end, is_quoted in literals if sensitivity else ():
            score = sensitivity * score_secret_value(text[start:end], is_quoted)
            yield Secret(
                "literal" if direct_sensitivity == sensitivity else "propagated",
                start,
                end,
                score,
            )


def find_secrets_in_text(
    text: str, min_score: float, whole_matches: bool = False
) -> list[Secret]:
    """Return the secret spans in a single text. See :func:`find_secrets` for the detection rules."""
    secrets, seen_spans = [], set()
    for kind, match, value_group in _iter_pattern_matches(text):
        secrets.append(
            Secret(kind, *match.span(0 if whole_matches else value_group), 1.0)
        )
        seen_spans.add(match.span(value_group))
    for secret in _find_assigned_secrets(text):
        if secret.score >= min_score and (secret.start, secret.end) not in seen_spans:
            seen_spans.add((secret.start, secret.end))
            secrets.append(secret)
    return sorted(secrets, key=lambda secret: (secret.start, KINDS.index(secret.kind)))


def find_secrets(
    docs: DataFrame,
    min_score: float = 0.5,
    text: str = "text",
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column of ``(kind, start, end, score)`` structs, sorted by start and then kind.

    Offsets are in code points and ``end`` is exclusive. Pattern matches are always included, with score 1: ``assign``
    is a value of six or more characters after a password, secret, token or API key keyword; ``access`` is a cloud
    access key id; ``hex`` is a run of 24 or more hexadecimal digits. The lexer adds literals that score at least
    ``min_score`` and do not duplicate such a span: ``literal`` if assigned directly to a sensitive name,
    ``propagated`` if assigned to one through other variables. Null or empty text yields no secrets, an existing
    ``secrets`` column is replaced, and empty input produces empty output.

    An ``assign`` span covers only the value, which is the part to mask. With ``whole_matches`` it starts at the keyword.
    """

    def scan_batch(texts: list[str]) -> pa.Array:
        return pa.array(
            [
                find_secrets_in_text(string, min_score, whole_matches)
                for string in texts
            ],
            _SECRETS_ARROW_TYPE,
        )

    return docs.withColumn("secrets", apply_text_udf(scan_batch, SECRETS_SCHEMA, text))


def redact_text(text: Column, min_score: float = 0.5, mask: str = "<SECRET>") -> Column:
    """Replace each secret with ``mask``, merging overlapping spans. Nulls and texts without secrets are unchanged."""

    def redact(string: str) -> str | None:
        parts, position = [], 0
        for secret in find_secrets_in_text(string, min_score):
            if secret.start >= position:
                parts += [string[position : secret.start], mask]
            position = max(position, secret.end)
        return "".join([*parts, string[position:]]) if parts else None

    redacted = apply_text_udf(
        lambda texts: pa.array(map(redact, texts), pa.string()), "string", text
    )
    return coalesce(redacted, text)


def redact_secrets(
    docs: DataFrame, min_score: float = 0.5, mask: str = "<SECRET>"
) -> DataFrame:
    """Apply :func:`redact_text` to the ``text`` column and recompute ``n_chars`` if that column is present."""
    docs = docs.withColumn("text", redact_text(col("text"), min_score, mask))
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )
