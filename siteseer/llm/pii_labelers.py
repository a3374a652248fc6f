"""PII candidate generation and the noisy labeling functions that vote on each candidate.

High-recall patterns generate candidate spans, many of them false positives. Five labelers then vote for a span, vote
against it or abstain. Two check its format, one uses gazetteers, and two check its context. None is assumed reliable.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from siteseer.llm.label_model import ABSTAIN, AGAINST, FOR
from siteseer.llm.pii_patterns import extract_digits, has_digit, passes_luhn

# Maps each labeler to an upper bound on its false negative rate (the fraction of true PII that it votes against).
LABELERS = {
    "layout": 0.1,
    "validity": 0.02,
    "gazetteer": 0.3,
    "cue": 0.1,
    "neighbours": 0.1,
}


def _word_set(words: str) -> frozenset[str]:
    return frozenset(words.split())


# Common given and family names in English, German, French and Spanish.
GIVEN_NAMES = _word_set(
    "alice ana andreas anna anne antonio barbara carlos carmen charles claire daniel david elena elizabeth emily emma "
    "francisco george hans helen isabel jacques james jane javier jean jennifer john jose josé juan julia klaus laura "
    "linda lucas luis manuel maria maría marie mary michael michel nicolas patricia paul peter petra pierre richard "
    "robert sabine sarah sophie stefan susan thomas ursula william wolfgang"
)
FAMILY_NAMES = _word_set(
    "anderson becker bernard brown davis dubois durand fernández fischer garcia garcía gonzález johnson jones lopez "
    "lópez martin martinez meyer miller moreau müller pérez rodriguez sánchez schmidt schneider smith taylor wagner "
    "weber williams wilson"
)
TITLES = _word_set(
    "dr frau herr madame miss mme monsieur mr mrs ms prof señor señora sr sra"
)
# Words indicating that a capitalised phrase names a place or an organisation.
NON_PERSON_WORDS = _word_set(
    "airport avenue bank church city college company corporation county foundation group hospital hotel inc institute "
    "lake ltd museum new north road saint san school south states street the united university"
)
# Greetings and sentence openers that are not part of the name that follows them.
SALUTATIONS = _word_set(
    "ask call cher chère contact dear estimada estimado hello hi liebe lieber patient thanks"
)
STREET_WORDS = _word_set(
    "allee ave avenida avenue blvd boulevard calle court drive gasse lane platz rd road rue st straße street weg"
)
MAIL_PROVIDERS = _word_set(
    "aol gmail gmx hotmail icloud orange outlook proton protonmail yahoo"
)
ROLE_MAILBOXES = _word_set(
    "admin contact help info noreply office press sales support webmaster"
)
TOP_LEVEL_DOMAINS = _word_set(
    "at ca ch co com de edu es eu fr gov info io me net nl org uk us"
)
# IBAN length by country, and the number prefixes and lengths of the major card networks.
IBAN_LENGTHS = {
    "AT": 20,
    "BE": 16,
    "CH": 21,
    "DE": 22,
    "ES": 24,
    "FR": 27,
    "GB": 22,
    "IE": 22,
    "IT": 27,
    "NL": 18,
}
CARD_NETWORK_PATTERN = re.compile(
    r"4\d{12}(?:\d{3}){0,2}|(?:5[1-5]|2[2-7]|35|6[025])\d{14}|3[47]\d{13}|3[068]\d{12}"
)
# Words that precede non-personal identifiers, such as order or serial numbers.
REFERENCE_WORDS = _word_set(
    "artikel bestellung build commande ean factura facture invoice isbn item order part pedido rechnung ref reference "
    "serial sku ticket tracking version"
)

_CONTEXT_CHARACTERS = 48
_CUE_WORDS = 4
_WORD = re.compile(r"[^\W\d_]+")
_ADJOINING_PREFIX = re.compile(r"(?:[\w$€£/=]|\w[.-])\Z")
_ADJOINING_SUFFIX = re.compile(
    r"[\w/]|[.-]\w| ?(?:[%€]|(?:kg|km|ms|[kKMG]B|EUR|USD)\b)"
)

_CAPITAL = "[A-ZÀ-ÖØ-Þ]"
_SMALL = "[a-zß-öø-ÿ]"
_NAME_WORD_TAIL = (
    rf"(?:'{_CAPITAL})?{_SMALL}{{1,30}}+(?:-?{_CAPITAL}{_SMALL}{{1,30}}+)?"
)
_NAME_WORD = _CAPITAL + _NAME_WORD_TAIL
_NAME_WORDS = rf"(?: {_NAME_WORD}){{1,3}}"
_COMPOUND_STREET = rf"{_CAPITAL}{_SMALL}{{2,30}}(?:stra(?:ß|ss)e|weg|gasse|platz|allee)"
_NOT_AFTER_SALUTATION = "".join(
    rf"(?<!\b{word.capitalize()})" for word in sorted(SALUTATIONS | TITLES)
)
_OBFUSCATED_AT = r"(?: ?[\[({](?:at|AT)[\])}] ?| AT | @ )"
_OBFUSCATED_DOT = r"(?: ?[\[({](?:dot|DOT)[\])}] ?| (?:dot|DOT) |\.)"
_AT_MARKS = ("at]", "at)", "at}", "AT", " @ ")

LabelingFunction = Callable[[str], int]


def extract_words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _vote(is_positive: object, is_negative: object = False) -> int:
    return AGAINST if is_negative else FOR if is_positive else ABSTAIN


def _make_layout_labeler(
    positive_pattern: str, negative_pattern: str = "(?!)"
) -> LabelingFunction:
    patterns = re.compile(positive_pattern), re.compile(negative_pattern)
    return lambda span: _vote(*(pattern.fullmatch(span) for pattern in patterns))


def _abstain(span: str) -> int:
    return ABSTAIN


def _is_dummy_number(digits: str) -> bool:
    return len(set(digits)) == 1 or digits in "01234567890123456789"


def _vote_card_validity(span: str) -> int:
    digits = extract_digits(span)
    return _vote(True, _is_dummy_number(digits) or not passes_luhn(digits))


def _vote_iban_validity(span: str) -> int:
    compact = span.replace(" ", "")
    return _vote(
        True,
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
        != 1,
    )


def _vote_phone_validity(span: str) -> int:
    return _vote(
        False,
        not 9 <= len(digits := extract_digits(span)) <= 12 or _is_dummy_number(digits),
    )


def _vote_national_id_validity(span: str) -> int:
    digits = extract_digits(span)
    return _vote(
        False,
        re.match(r"000|666|9|...00|.....0000", digits) or _is_dummy_number(digits),
    )


def _vote_date_validity(span: str) -> int:
    smaller_part, larger_part, year = sorted(map(int, re.findall("[0-9]+", span)))
    return _vote(
        False,
        not (1 <= smaller_part <= 12 and larger_part <= 31 and 1900 <= year < 2100),
    )


def _parse_ipv6(span: str) -> ipaddress.IPv6Address | None:
    try:
        return ipaddress.IPv6Address(span)
    except ValueError:
        return None


def _vote_ipv6_range(span: str) -> int:
    address = _parse_ipv6(span)
    return _vote(
        address is not None,
        address is not None and (address.is_reserved or not address.is_global),
    )


def _vote_repeated_word(span: str) -> int:
    return _vote(False, len(set(words := extract_words(span))) < len(words))


def _vote_name_gazetteer(span: str) -> int:
    words = extract_words(span)
    return _vote(
        words[0] in GIVEN_NAMES or words[-1] in FAMILY_NAMES,
        NON_PERSON_WORDS.intersection(words),
    )


def _vote_email_gazetteer(span: str) -> int:
    words = extract_words(span)
    return _vote(
        MAIL_PROVIDERS.intersection(words), ROLE_MAILBOXES.intersection(words[:1])
    )


def _vote_street_gazetteer(span: str) -> int:
    words = extract_words(span)
    is_compound = not span[0].isdigit()
    return _vote(
        True, not (is_compound or STREET_WORDS.intersection([words[0], words[-1]]))
    )


@dataclass(frozen=True)
class PiiKind:
    """Candidate pattern and labelers for one PII kind. Texts that fail the cheap ``may_occur`` prefilter are skipped."""

    name: str
    pattern: re.Pattern
    layout: LabelingFunction
    validity: LabelingFunction
    gazetteer: LabelingFunction
    cues: frozenset[str]
    counter_cues: frozenset[str] = REFERENCE_WORDS
    may_occur: Callable[[str], bool] = has_digit


PII_KINDS = (
    PiiKind(
        "spelled_email",
        re.compile(
            rf"\b[\w.+-]{{1,64}}+(?:{_OBFUSCATED_DOT}\w{{1,64}}+)?{_OBFUSCATED_AT}"
            rf"(?:[\w-]{{1,63}}+{_OBFUSCATED_DOT}){{1,4}}\w{{2,24}}"
        ),
        layout=_make_layout_labeler(
            rf".*\W(?:{'|'.join(sorted(TOP_LEVEL_DOMAINS))})", r".*\d"
        ),
        validity=_abstain,
        gazetteer=_vote_email_gazetteer,
        cues=_word_set("contact correo courriel email kontakt mail reach write"),
        may_occur=lambda text: any(marker in text for marker in _AT_MARKS),
    ),
    PiiKind(
        "ipv6",
        re.compile(
            r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){1,6}:[0-9A-Fa-f]{1,4}"
        ),
        layout=_make_layout_labeler(r"(?:\w+:){7}\w+"),
        validity=lambda span: _vote(False, _parse_ipv6(span) is None),
        gazetteer=_vote_ipv6_range,
        cues=_word_set("address client from host ip ipv login"),
    ),
    PiiKind(
        "card_number",
        re.compile(
            r"[0-9](?<![0-9]{2})(?<![0-9][ .-][0-9])(?:[ .-]?[0-9]){12,18}+(?![ .-]?[0-9])"
        ),
        layout=_make_layout_labeler(
            r"\d{4}([ .-])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5})"
        ),
        validity=_vote_card_validity,
        gazetteer=lambda span: _vote(
            True, not CARD_NETWORK_PATTERN.fullmatch(extract_digits(span))
        ),
        cues=_word_set(
            "amex card carte credit debit karte kreditkarte mastercard tarjeta visa"
        ),
    ),
    PiiKind(
        "phone_number",
        re.compile(
            r"[(0-9](?<![0-9+].)(?<![0-9)][ .-].)[0-9]{1,4}\)?(?:[ ./-][0-9]{2,8}+){1,4}+(?![ .-]?[0-9])"
        ),
        layout=_make_layout_labeler(
            r"\(\d{3}\) \d{3}-\d{4}|\d{3}([.-])\d{3}\1\d{4}|0\d([ .])\d\d(?:\2\d\d){3}",
            r"\d+\.\d+",
        ),
        validity=_vote_phone_validity,
        gazetteer=lambda span: _vote(
            False, re.match("0?800|888|877|866", extract_digits(span))
        ),
        cues=_word_set(
            "appelez call cell fax handy llame mobile móvil phone portable tel telefon téléphone teléfono"
        ),
    ),
    PiiKind(
        "national_id",
        re.compile(r"[0-9](?<![0-9]{2})[0-9]{2}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])"),
        layout=_make_layout_labeler(r"\d{3}-\d\d-\d{4}"),
        validity=_vote_national_id_validity,
        gazetteer=_abstain,
        cues=_word_set("insurance security social ssn taxpayer"),
    ),
    PiiKind(
        "iban",
        re.compile(
            r"[A-Z][A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9][A-Z0-9]{0,2})?"
        ),
        layout=_make_layout_labeler(r"(?:\w{4} )+\w{1,4}"),
        validity=_vote_iban_validity,
        gazetteer=lambda span: _vote(
            IBAN_LENGTHS.get(span[:2]) == len(span.replace(" ", ""))
        ),
        cues=_word_set("account bank compte cuenta iban konto transfer"),
    ),
    PiiKind(
        "birth_date",
        re.compile(
            r"[0-9](?<![0-9]{2})(?:[0-9]{3}-[0-9]{2}-[0-9]{2}|[0-9]?([./])[0-9]{1,2}\1[0-9]{4})(?![0-9])"
        ),
        layout=_abstain,
        validity=_vote_date_validity,
        gazetteer=_abstain,
        cues=_word_set(
            "birth birthday born dob geboren geburtsdatum nacida nacido nacimiento naissance né née"
        ),
        counter_cues=_word_set("due posted published released updated"),
    ),
    PiiKind(
        "address",
        re.compile(
            rf"[0-9](?<![0-9]{{2}})[0-9]{{0,4}},?(?: (?:rue|avenue|boulevard)(?: de la| des| de| du)?)?{_NAME_WORDS}"
            rf"|(?:(?:Calle|Avenida){_NAME_WORDS},?|{_COMPOUND_STREET}) [0-9]{{1,4}}[a-z]?"
        ),
        layout=_make_layout_labeler("(?!)", r"\d+,? \w+"),
        validity=_vote_repeated_word,
        gazetteer=_vote_street_gazetteer,
        cues=_word_set(
            "address adresse deliver dirección habite live lives living resides ship vive wohne wohnt"
        ),
    ),
    PiiKind(
        "person",
        re.compile(
            rf"{_NAME_WORD}(?= {_CAPITAL}){_NOT_AFTER_SALUTATION}(?: {_CAPITAL}\.)?(?: {_NAME_WORD}{_NOT_AFTER_SALUTATION}){{1,2}}"
        ),
        layout=_make_layout_labeler(r"\w+ \w\. \w+"),
        validity=_vote_repeated_word,
        gazetteer=_vote_name_gazetteer,
        cues=TITLES
        | SALUTATIONS
        | _word_set("name named nom nombre regards signed sincerely"),
        counter_cues=_word_set("at in near the"),
        may_occur=bool,
    ),
)


class Candidate(NamedTuple):
    """A candidate span for ``PII_KINDS[kind]``, with one vote per labeler and the context words on either side."""

    kind: int
    start: int
    end: int
    votes: tuple[int, ...]
    before: list[str]
    after: list[str]


def candidates(text: str) -> Iterator[Candidate]:
    """Yield every candidate span in a text, ordered by kind and then start offset."""
    prefilter_results = {
        prefilter: prefilter(text)
        for prefilter in {kind.may_occur for kind in PII_KINDS}
    }
    for kind_index, kind in enumerate(PII_KINDS):
        for match in (
            kind.pattern.finditer(text) if prefilter_results[kind.may_occur] else ()
        ):
            span, (start, end) = match[0], match.span()
            left = text[max(start - _CONTEXT_CHARACTERS, 0) : start]
            right = text[end : end + _CONTEXT_CHARACTERS]
            before = extract_words(left)[: -_CUE_WORDS - 1 : -1]
            cue_vote = next(
                filter(
                    None,
                    (
                        _vote(word in kind.cues, word in kind.counter_cues)
                        for word in before
                    ),
                ),
                ABSTAIN,
            )
            neighbours_vote = _vote(
                False,
                _ADJOINING_PREFIX.search(left[-2:]) or _ADJOINING_SUFFIX.match(right),
            )
            votes = (
                kind.layout(span),
                kind.validity(span),
                kind.gazetteer(span),
                cue_vote,
                neighbours_vote,
            )
            yield Candidate(
                kind_index, start, end, votes, before, extract_words(right)[:2]
            )
