"""Extract PII mentions from a single text: confirmed identifiers, candidates, and their context words.

All searches run in linear time, even on long runs of letters or digits.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

from tallyhouse.llm.checksums import passes_luhn

KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# A candidate is a token containing a digit or an at sign (literal or spelled out), plus any numbers that follow it.
_CANDIDATE_MARKER = re.compile(r"[0-9@\[(](?:(?<=[0-9@])|at[\])])")
_CANDIDATE = re.compile(
    rf"(?<![^\s=])[^\s=]*?{_CANDIDATE_MARKER.pattern}[^\s=]*+(?:(?<=[0-9)]) \(?[0-9][0-9().-]*+(?!\w))*+"
)
_OPENING, _CLOSING = "\"'<[{", "\"'>]}).,;:!?"
_MIN_CANDIDATE_LENGTH = 6

_CONTEXT_CHARACTERS = 64
_CONTEXT_WORD = re.compile(r"[^\W\d_]+")


class Mention(NamedTuple):
    """A span containing an identifier of type ``kind``, or an unconfirmed candidate if ``kind`` is None."""

    start: int
    end: int
    kind: str | None
    instance: str
    patterns: list[str]


def find_mentions(text: str) -> list[Mention]:
    """Return the confirmed identifiers in ``text``, plus the candidates that do not overlap them."""
    if not _CANDIDATE_MARKER.search(text):
        return []
    spans: list[tuple[int, int, str | None]] = list(_find_confirmed_spans(text))
    confirmed_mask = bytearray(len(text))
    for start, end, _ in spans:
        confirmed_mask[start:end] = b"\1" * (end - start)
    spans += [
        (start, end, None)
        for start, end in _find_candidate_spans(text)
        if confirmed_mask.find(1, start, end) < 0
    ]
    return [
        Mention(
            start,
            end,
            kind,
            text[start:end].lower(),
            _extract_context_patterns(text, start, end),
        )
        for start, end, kind in spans
    ]


def _find_confirmed_spans(text: str) -> Iterator[tuple[int, int, str]]:
    yield from _find_email_spans(text)
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        yield from (
            (*match.span(), kind)
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _find_email_spans(text: str) -> Iterator[tuple[int, int, str]]:
    """Find each domain, then scan backwards for its local part, no further than the previous address."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(_LOCAL_PART))
        min_start = domain.start()
        if start < domain.start():
            min_start = domain.end()
            yield start, domain.end(), "email"


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = match.replace(" ", "").replace("-", "")
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(match: str) -> bool:
    return 10 <= sum(map(str.isdigit, match)) <= 15


def _find_candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    for match in _CANDIDATE.finditer(text):
        start = match.end() - len(match[0].lstrip(_OPENING))
        end = match.start() + len(match[0].rstrip(_CLOSING))
        if end - start >= _MIN_CANDIDATE_LENGTH:
            yield start, end


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return patterns of one word before, two before, one on each side and two after, with ``_`` for the mention."""
    left = text[max(0, start - _CONTEXT_CHARACTERS) : start].rpartition("\n")[2]
    right = text[end : end + _CONTEXT_CHARACTERS].partition("\n")[0]
    words_before = _CONTEXT_WORD.findall(left.lower())
    words_after = _CONTEXT_WORD.findall(right.lower())
    return [
        " ".join(
            [*words_before[len(words_before) - n_before :], "_", *words_after[:n_after]]
        )
        for n_before, n_after in ((1, 0), (2, 0), (1, 1), (0, 2))
        if n_before <= len(words_before) and n_after <= len(words_after)
    ]
