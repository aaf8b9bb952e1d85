"""Detect and mask personal data (PII) using anchor expansion.

A single Aho-Corasick pass finds the anchors in a text: at-signs, digits, plus signs, URL schemes and
keywords such as "iban" or "password". A small parser then expands each anchor to the boundaries of
the entity and validates it. The remaining text between anchors is never rescanned.
"""

import re
import string
from collections import defaultdict
from collections.abc import Callable
from typing import NamedTuple

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    concat,
    greatest,
    lit,
    struct,
    substr,
    upper,
    when,
)

from ordermason.llm.texts import apply_text_udf, text_or_empty

# Base kinds are detected by format alone; contextual kinds need a URL scheme or a keyword.
BASE_KINDS = ("email", "ip", "card", "phone")
CONTEXTUAL_KINDS = (
    "spelled_email",
    "local_phone",
    "login",
    "iban",
    "account",
    "secret",
    "address",
)
KINDS = BASE_KINDS + CONTEXTUAL_KINDS

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"

# Parsers operate on ASCII-lowercased text. Each pattern is anchored at a given position.
_LOCAL_PART_CHARS = frozenset(string.ascii_lowercase + string.digits + "._%+-")
_DOMAIN_RE = re.compile(r"[a-z0-9-]++(?:\.[a-z0-9-]++)++")
_SPELLED_DOMAIN_RE = re.compile(
    r" ?[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]++)++"
)
_DOTTED_NUMBERS_RE = re.compile(r"[0-9]++(?:\.[0-9]++){0,3}")
_DIGIT_GROUPS_RE = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_PHONE_NUMBER_RE = re.compile(r"[ ().0-9-]*[0-9]")
_LOGIN_RE = re.compile(r"[^\s/?#@:]++:[^\s/?#@]++(?=@)")
_KEYWORD_SUFFIX_RE = re.compile(
    r"""(?: (?:number|no\b\.?|id\b))?(?: is\b)?[ \t"':=#]{1,6}"""
)
_ASSIGNMENT_RE = re.compile(r"""["']?[ \t]*+[:=]++[ \t]*+["']?""")
_IBAN_RE = re.compile(r"[a-z]{2}[0-9]{2}(?: ?[a-z0-9]){11,30}")
_ACCOUNT_RE = re.compile(r"[a-z]{0,3}[0-9](?:[ -]?[0-9]){5,33}\b")
_SECRET_RE = re.compile(r"""[^\s"',;]{6,}""")
_STREET_ADDRESS_RE = re.compile(r"\b[0-9]{1,5}[a-z]? (?:[^\W_]{1,24} ){1,3}\Z")
_MAX_STREET_ADDRESS_LENGTH = 82


class Candidate(NamedTuple):
    """A parsed span. Even if it is invalid, later matches of the same kind cannot overlap it."""

    start: int
    end: int
    is_valid: bool


class Anchor(NamedTuple):
    """An anchor's span in the lowercased ``text``, with ``floor`` bounding leftward expansion."""

    text: str
    original: str
    start: int
    end: int
    floor: int

    def mailbox_start(self, end: int) -> int:
        """Return the start offset of the email local part that ends at ``end``."""
        while end > self.floor and self.text[end - 1] in _LOCAL_PART_CHARS:
            end -= 1
        return end

    def cued(
        self, value_re: re.Pattern, separator_re: re.Pattern = _KEYWORD_SUFFIX_RE
    ) -> re.Match | None:
        """Match ``value_re`` after this anchor and a separator, if the anchor is a whole word."""
        if self.text[self.start - 1 : self.start].isalnum():
            return None
        separator = separator_re.match(self.text, self.end)
        return separator and value_re.match(self.text, separator.end())


def _parse_email(anchor: Anchor) -> Candidate | None:
    start = anchor.mailbox_start(anchor.start)
    domain = start < anchor.start and _DOMAIN_RE.match(anchor.text, anchor.end)
    return Candidate(start, domain.end(), True) if domain else None


def _parse_ip(anchor: Anchor) -> Candidate:
    match = _DOTTED_NUMBERS_RE.match(anchor.text, anchor.start)
    octets = [octet.lstrip("0").zfill(3) for octet in match[0].split(".")]
    is_valid = len(octets) == 4 and all(
        len(octet) == 3 and octet <= "255" for octet in octets
    )
    return Candidate(*match.span(), is_valid)


def _parse_card(anchor: Anchor) -> Candidate:
    match = _DIGIT_GROUPS_RE.match(anchor.text, anchor.start)
    digits = _extract_digits(match[0])
    return Candidate(*match.span(), 14 <= len(digits) <= 19 and _passes_luhn(digits))


def _parse_phone(anchor: Anchor) -> Candidate:
    number = _PHONE_NUMBER_RE.match(anchor.text, anchor.start + 1)
    return Candidate(
        anchor.start, number.end(), 10 <= len(_extract_digits(number[0])) <= 15
    )


def _parse_spelled_email(anchor: Anchor) -> Candidate | None:
    local_part_end = anchor.start - anchor.text.endswith(" ", 0, anchor.start)
    start = anchor.mailbox_start(local_part_end)
    domain = start < local_part_end and _SPELLED_DOMAIN_RE.match(
        anchor.text, anchor.end
    )
    return Candidate(start, domain.end(), True) if domain else None


def _parse_local_phone(anchor: Anchor) -> Candidate | None:
    number = anchor.cued(_PHONE_NUMBER_RE)
    return number and Candidate(
        *number.span(), 7 <= len(_extract_digits(number[0])) <= 15
    )


def _parse_login(anchor: Anchor) -> Candidate | None:
    login = _LOGIN_RE.match(anchor.text, anchor.end)
    return login and Candidate(*login.span(), True)


def _parse_iban(anchor: Anchor) -> Candidate | None:
    """Parse an IBAN. The regex may overrun into later words, so the checksum determines the end."""
    if match := anchor.cued(_IBAN_RE):
        start = match.start()
        for end in range(match.end(), start + 14, -1):
            is_word_boundary = (
                anchor.text[end - 1] != " " and not anchor.text[end : end + 1].isalnum()
            )
            if is_word_boundary and _passes_mod_97(
                anchor.text[start:end].replace(" ", "")
            ):
                return Candidate(start, end, True)
    return None


def _parse_account(anchor: Anchor) -> Candidate | None:
    number = anchor.cued(_ACCOUNT_RE)
    return number and Candidate(*number.span(), True)


def _parse_secret(anchor: Anchor) -> Candidate | None:
    """Parse the value assigned to a keyword, requiring letters and digits to exclude plain words."""
    if not (value := anchor.cued(_SECRET_RE, _ASSIGNMENT_RE)):
        return None
    return Candidate(
        *value.span(),
        bool(_extract_digits(value[0])) and any(map(str.isalpha, value[0])),
    )


def _parse_address(anchor: Anchor) -> Candidate | None:
    """Parse a house number and a capitalised street name followed by a street suffix."""
    if anchor.text[anchor.end : anchor.end + 1].isalnum():
        return None
    search_start = max(anchor.floor, anchor.start - _MAX_STREET_ADDRESS_LENGTH)
    match = _STREET_ADDRESS_RE.search(anchor.text, search_start, anchor.start)
    words = anchor.original[match.start() : anchor.end].split() if match else []
    if not words or any(word[0].islower() for word in words):
        return None
    return Candidate(match.start(), anchor.end, True)


# Maps each kind to its parser and the anchors that trigger it.
_PARSERS: dict[str, tuple[Callable[[Anchor], Candidate | None], list[str]]] = {
    "email": (_parse_email, ["@"]),
    "ip": (_parse_ip, list(string.digits)),
    "card": (_parse_card, list(string.digits)),
    "phone": (_parse_phone, [f"+{digit}" for digit in string.digits]),
    "spelled_email": (_parse_spelled_email, ["[at]", "(at)"]),
    "local_phone": (_parse_local_phone, ["tel", "telephone", "phone", "mobile", "fax"]),
    "login": (_parse_login, ["://"]),
    "iban": (_parse_iban, ["iban"]),
    "account": (
        _parse_account,
        ["account", "acct", "routing", "passport", "ssn", "social security"],
    ),
    "secret": (
        _parse_secret,
        ["password", "passwd", "secret", "token", "api_key", "api key", "apikey"],
    ),
    "address": (
        _parse_address,
        ["street", "avenue", "road", "boulevard", "lane", "drive"],
    ),
}


def find_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``spans``, an array of PII matches with ``kind`` and code point offsets ``start``, ``end``.

    End offsets are exclusive. Spans are sorted by start, then by the order of ``KINDS``. Matching
    within a kind is leftmost-longest, and a match that fails validation is dropped along with its
    substrings. Spans of different kinds may overlap.

    Texts are scanned in full, in linear time. Null or empty text has no spans. Rows are processed
    independently: duplicates are preserved, other columns may be null, and empty input yields empty
    output. An existing ``spans`` column is overwritten.
    """
    kinds_by_anchor = defaultdict(list)
    for kind, (_, anchors) in _PARSERS.items():
        for anchor in anchors:
            kinds_by_anchor[anchor].append(kind)
    automaton = ahocorasick.Automaton()
    for anchor, kinds in kinds_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), kinds))
    automaton.make_automaton()
    spans = apply_text_udf(
        lambda text: _scan(automaton, text), _SPANS_SCHEMA, text_or_empty(text_column)
    )
    return docs.withColumn("spans", spans)


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with a ``[KIND]`` placeholder, merging overlapping spans."""

    def mask_span(acc: Column, span: Column) -> Column:
        preceding_text = substr(text, acc["end"] + 1, span["start"] - acc["end"])
        masked_segment = concat(preceding_text, lit("["), upper(span["kind"]), lit("]"))
        suffix = when(span["start"] >= acc["end"], masked_segment).otherwise("")
        end = greatest(acc["end"], span["end"])
        return struct(concat(acc["text"], suffix).alias("text"), end.alias("end"))

    initial = struct(lit("").alias("text"), lit(0).alias("end"))
    return aggregate(
        spans,
        initial,
        mask_span,
        lambda acc: concat(acc["text"], substr(text, acc["end"] + 1)),
    )


def _scan(automaton: ahocorasick.Automaton, raw: bytes) -> list[tuple[str, int, int]]:
    original = raw.decode(errors="replace")
    text = raw.lower().decode(errors="replace")
    last_end_by_kind = dict.fromkeys(KINDS, 0)
    spans = []
    for last_index, (length, kinds) in automaton.iter(text):
        start = last_index + 1 - length
        for kind in kinds:
            if start < last_end_by_kind[kind]:
                continue
            parse, _ = _PARSERS[kind]
            if candidate := parse(
                Anchor(text, original, start, last_index + 1, last_end_by_kind[kind])
            ):
                last_end_by_kind[kind] = candidate.end
                if candidate.is_valid:
                    spans.append((kind, candidate.start, candidate.end))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _extract_digits(text: str) -> str:
    return re.sub(r"[^0-9]+", "", text)


def _passes_luhn(digits: str) -> bool:
    undoubled = map(int, digits[-1::-2])
    doubled = map(int, digits[-2::-2])
    return (
        sum(undoubled) + sum(sum(divmod(2 * digit, 10)) for digit in doubled)
    ) % 10 == 0


def _passes_mod_97(iban: str) -> bool:
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
