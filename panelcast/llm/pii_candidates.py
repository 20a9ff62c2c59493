"""Generate candidate PII spans and extract their format and context features.

*Strict* generators find unambiguous matches: plain email addresses, IPv4 addresses, card numbers with a valid check
digit, and international phone numbers. *Loose* generators optimise for recall only. They match obfuscated and
non-ASCII addresses, IPv6, and every sequence of digit groups with the length of a phone or card number, so their
spans overlap and most are false positives. All generators run in time linear in the text length.
"""

import re
import string
from collections.abc import Iterator
from ipaddress import IPv6Address
from itertools import chain
from typing import NamedTuple

EMAIL, IP, CARD, PHONE = KINDS = ("email", "ip", "card", "phone")

# Context keywords that precede each kind of PII, in English, German, French and Spanish.
PII_KEYWORDS = {
    EMAIL: "email mail contact write reach kontakt courriel correo contacto".split(),
    IP: "ip host client address login adresse dirección".split(),
    CARD: "card visa mastercard amex credit debit karte kreditkarte carte tarjeta".split(),
    PHONE: "phone tel telephone call mobile cell fax telefon handy téléphone portable teléfono móvil".split(),
}
# Context keywords that precede non-personal numbers and identifiers.
NON_PII_KEYWORDS = (
    "order invoice tracking serial isbn ean sku part ref ticket id build version timestamp checksum seed total "
    "population bestellung rechnung commande facture pedido factura"
).split()
# The most common top-level domains in email addresses.
COMMON_DOMAINS = "com org net edu gov info io de fr es uk eu".split()

_CONTEXT_CHARS = 40
_MAX_GROUPS = 7
_MAX_LOCAL_CHARS = 64

_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_STRICT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_STRICT_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_STRICT_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_STRICT_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_DIGITS = re.compile(r"[0-9]+")
_NUMERIC_RUN = re.compile(r"[0-9][ ()./0-9-]*+")
_DOT = r"(?:\.| ?[\[(](?:dot|DOT|\.)[\])] ?| (?:dot|DOT) )"
# Each pattern starts with a literal prefix, which keeps the regex search fast.
_LOOSE_DOMAINS = [
    re.compile(rf"{at}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,6}}")
    for at in (
        r"@[\])]? ?",
        r"at(?<=[ \[(]at)(?:[\])] ?| )",
        r"AT(?<=[ \[(]AT)(?:[\])] ?| )",
    )
]
# Matched against the reversed text preceding the at sign.
_LOOSE_LOCAL = re.compile(
    r"[\[(]? ?[\w%+-]++(?:(?:\.| ?[\])](?i:tod)[\[(] ?| (?i:tod) )[\w%+-]++)*+"
)
_LOOSE_IPV4 = re.compile(
    r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\]|\(\.\))[0-9]{1,3}){3}(?![0-9])"
)
_IPV6_TAIL = re.compile(r":(?:[0-9A-Fa-f]{0,4}:){1,7}[0-9A-Fa-f]{0,4}")
_YEAR = re.compile(r"(?<![0-9])(?:19|20)[0-9][0-9](?![0-9])")
_ADJACENT_DIGITS = re.compile(r"([ ().,:/-]{0,2})([0-9]+)")
_WORD = re.compile(r"[^\W\d_]+")


class Candidate(NamedTuple):
    """A candidate PII span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    strict: bool


def find_candidates(text: str) -> Iterator[Candidate]:
    """Yield all strict candidates, then the loose candidates that do not duplicate a strict one."""
    numeric_runs = [match.span() for match in _NUMERIC_RUN.finditer(text)]
    strict_spans = dict.fromkeys(
        chain(_find_strict_emails(text), _find_strict_numbers(text, numeric_runs))
    )
    yield from (Candidate(*span, True) for span in strict_spans)
    loose_spans = chain(
        _find_loose_emails(text),
        _find_loose_ips(text),
        _find_digit_windows(text, numeric_runs),
    )
    yield from (
        Candidate(*span, False) for span in loose_spans if span not in strict_spans
    )


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _are_valid_octets(groups: list[str]) -> bool:
    return all(int(group.lstrip("0")[:4] or 0) <= 255 for group in groups)


def _find_strict_emails(text: str) -> Iterator[tuple[str, int, int]]:
    """Match each domain and extend it leftwards. Equivalent to a full regex, but avoids rescanning long words."""
    last_end = 0
    for domain in _STRICT_DOMAIN.finditer(text):
        min_start = max(last_end, text.rfind("@", last_end, domain.start()))
        start = min_start + len(text[min_start : domain.start()].rstrip(_LOCAL_CHARS))
        if start < domain.start():
            last_end = domain.end()
            yield EMAIL, start, last_end


def _find_strict_numbers(
    text: str, numeric_runs: list[tuple[int, int]]
) -> Iterator[tuple[str, int, int]]:
    for start, end in numeric_runs:
        for match in _STRICT_IP.finditer(text, start, end):
            if _are_valid_octets(match[0].split(".")):
                yield IP, *match.span()
        for match in _STRICT_CARD.finditer(text, start, end):
            if 12 <= len(
                digits := "".join(_DIGITS.findall(match[0]))
            ) <= 19 and passes_luhn(digits):
                yield CARD, *match.span()
        match = _STRICT_PHONE.match(text, max(start - 1, 0), end)
        if match and 9 <= sum(map(len, _DIGITS.findall(match[0]))) <= 15:
            yield PHONE, *match.span()


def _find_loose_emails(text: str) -> Iterator[tuple[str, int, int]]:
    for domain in chain.from_iterable(
        pattern.finditer(text) for pattern in _LOOSE_DOMAINS
    ):
        if local_part := _LOOSE_LOCAL.match(
            _text_before(text, domain.start(), _MAX_LOCAL_CHARS)[::-1]
        ):
            yield EMAIL, domain.start() - local_part.end(), domain.end()


def _find_loose_ips(text: str) -> Iterator[tuple[str, int, int]]:
    if "[.]" in text or "(.)" in text:
        yield from ((IP, *match.span()) for match in _LOOSE_IPV4.finditer(text))
    for tail in _IPV6_TAIL.finditer(text):
        head = _text_before(text, tail.start(), 4)
        yield IP, tail.start() - len(head) + len(
            head.rstrip(string.hexdigits)
        ), tail.end()


def _find_digit_windows(
    text: str, numeric_runs: list[tuple[int, int]]
) -> Iterator[tuple[str, int, int]]:
    for run in numeric_runs:
        groups = [match.span() for match in _DIGITS.finditer(text, *run)]
        for idx, (start, _) in enumerate(groups):
            prefix, n_digits = _text_before(text, start, 1), 0
            for group_start, end in groups[idx : idx + _MAX_GROUPS]:
                n_digits += end - group_start
                if end - start > 3 * n_digits:
                    break
                if 7 <= n_digits <= 15:
                    yield PHONE, start - (
                        prefix == "+" or (prefix == "(" and ")" in text[start:end])
                    ), end
                if 12 <= n_digits <= 19:
                    yield CARD, start, end


def _text_before(text: str, position: int, length: int) -> str:
    return text[max(position - length, 0) : position]


def extract_features(text: str, candidate: Candidate) -> dict[str, float]:
    """Return the classifier features for a candidate."""
    kind, start, end, _ = candidate
    before = _text_before(text, start, _CONTEXT_CHARS)
    after = text[end : end + _CONTEXT_CHARS]
    preceding_words = _WORD.findall(before.lower())[::-1]
    return {
        **{f"is_{pii_kind}": kind == pii_kind for pii_kind in KINDS},
        **_format_features(text[start:end]),
        **_boundary_features("before", before[::-1]),
        **_boundary_features("after", after),
        "own_cue": _keyword_proximity(preceding_words, PII_KEYWORDS[kind]),
        "impersonal_cue": _keyword_proximity(preceding_words, NON_PII_KEYWORDS),
    }


def _format_features(span: str) -> dict[str, float]:
    groups = _DIGITS.findall(span)
    words = _WORD.findall(span.lower())
    digits = "".join(groups)
    lengths = [len(group) for group in groups] or [0]
    return {
        "n_digits": len(digits),
        "n_groups": len(groups),
        "first_group": lengths[0],
        "last_group": lengths[-1],
        "shortest_group": min(lengths),
        "longest_group": max(lengths),
        **{f"count of '{char}'": span.count(char) for char in " -./:+@("},
        "unbalanced": span.count("(") != span.count(")"),
        "leading_zero": digits.startswith("0"),
        "luhn": 12 <= len(digits) <= 19 and passes_luhn(digits),
        "is_address": (
            _is_ipv6(span)
            if ":" in span
            else len(groups) == 4 and _are_valid_octets(groups)
        ),
        "n_years": len(_YEAR.findall(span)),
        "bare_at": " at " in span.lower(),
        "n_spelt_dots": words.count("dot"),
        "common_domain": bool(words) and words[-1] in COMMON_DOMAINS,
    }


def _is_ipv6(span: str) -> bool:
    try:
        return bool(IPv6Address(span))
    except ValueError:
        return False


def _boundary_features(side: str, context: str) -> dict[str, float]:
    """Return features for a word or digits adjacent to one end of a span. ``context`` reads outwards from the span."""
    match = _ADJACENT_DIGITS.match(context)
    return {
        f"word_{side}": context[:1].isalpha() or context.startswith(("_", "/", "=")),
        f"digits_{side}": len(match[2]) if match else 0,
        f"attached_{side}": bool(match) and " " not in match[1],
        f"plus_{side}": bool(match) and context.startswith("+", match.end()),
        f"dotted_{side}": bool(match) and context.startswith(".", match.end()),
    }


def _keyword_proximity(words: list[str], keywords: list[str]) -> float:
    """Return the reciprocal rank of the first keyword in ``words`` (1, 1/2, ...), or 0 if there is none."""
    return next(
        (1 / distance for distance, word in enumerate(words, 1) if word in keywords), 0
    )


FEATURE_NAMES = tuple(extract_features("", Candidate(EMAIL, 0, 0, False)))
