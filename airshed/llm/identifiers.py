"""PII detection in a single text: identifiers validated by format, and candidates that need context to classify."""

import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

# Every identifier and candidate contains a match for this pattern, so texts without one can be skipped.
PREFILTER_PATTERN = r"[0-9@]|[\[(]at[\])]"

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")

# Broad candidate patterns: anything with an at sign (including spelled-out forms), alphanumeric codes and long numbers.
_CANDIDATE = re.compile(
    r"""(?<![\w.%+-])(?:
      (?P<address>[\w.%+-]*+(?:@|\ ?[\[(]at[\])]\ ?)[\w-]++(?:(?:\.|\ ?[\[(]dot[\])]\ ?)[\w-]++)*+)
    | (?P<code>(?=[\w-]*?[0-9])(?=[\w-]*?[A-Za-z])[\w-]{6,}+)
    | (?P<number>[+(]?[0-9](?:[\ ()./-]{0,2}[0-9]){6,}+)
    )""",
    re.VERBOSE,
)
_WORD = re.compile(r"[^\W\d_]+")
_CONTEXT_CHARACTERS = 48


class Span(NamedTuple):
    """The location of an identifier, as code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int


class Mention(NamedTuple):
    """An identifier (or a candidate, if `kind` is None) with up to two context words on each side, nearest first."""

    kind: str | None
    start: int
    end: int
    shape: str
    value: str
    before: list[str]
    after: list[str]


def checked_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, ordered by kind and start offset."""
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match.group())
        ]
    return spans


def mentions(text: str) -> list[Mention]:
    """Return the validated identifiers in a text, plus any candidates in the remaining text."""
    spans = checked_spans(text)
    masked_text = replace_spans(
        text, spans, lambda span: "\n" * (span.end - span.start)
    )
    matches = [
        (*span, "address" if span.kind == "email" else "number") for span in spans
    ]
    matches += [
        (None, *match.span(), match.lastgroup)
        for match in _CANDIDATE.finditer(masked_text)
    ]
    return [
        Mention(
            kind,
            start,
            end,
            shape,
            text[start:end],
            before=_WORD.findall(
                text[max(0, start - _CONTEXT_CHARACTERS) : start].lower()
            )[:-3:-1],
            after=_WORD.findall(text[end : end + _CONTEXT_CHARACTERS].lower())[:2],
        )
        for kind, start, end, shape in matches
    ]


def replace_spans(
    text: str, spans: list[Span], replacement: Callable[[Span], str]
) -> str:
    """Merge overlapping spans and replace each result. It takes the kind of its earliest span (the longest on ties)."""
    merged: list[Span] = []
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if merged and span.start < merged[-1].end:
            merged[-1] = merged[-1]._replace(end=max(merged[-1].end, span.end))
        else:
            merged.append(span)
    ends = [0, *(span.end for span in merged)]
    return (
        "".join(
            text[end : span.start] + replacement(span)
            for end, span in zip(ends, merged)
        )
        + text[ends[-1] :]
    )


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain, then extend left. Matching the local part first is quadratic on long runs of letters."""
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            search_start = domain.end()
        else:
            search_start = domain.start()


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = _NOT_DIGITS.sub("", value)
    luhn_terms = (
        sum(divmod(int(digit) << index % 2, 10))
        for index, digit in enumerate(reversed(digits))
    )
    return 16 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_phone(value: str) -> bool:
    return 8 <= len(_NOT_DIGITS.sub("", value)) <= 15
