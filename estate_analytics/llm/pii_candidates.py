"""PII candidate generation: strict matches that are always accepted, and loose matches for the model to score."""

import ipaddress
import re
import string
from collections.abc import Iterator

# Kinds with a strict format come first. Spans with the same start offset are sorted in this order.
KINDS = ["email", "ip", "card", "phone", "national_id", "iban", "secret"]
BASE_KINDS = KINDS[:4]

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_STRICT_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

_AT = r"(?: ?[\[(]at[\])] ?| at | ?@ ?)"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot |\.)"
# High-recall patterns; capture group 1 is the span. Quantifiers are bounded to prevent catastrophic backtracking,
# except in the secret patterns, which consume the whole value and can fail from only a few start positions in it.
_LOOSE_PATTERNS = [
    (kind, re.compile(pattern, re.ASCII))
    for kind, pattern in [
        (
            "email",
            rf"(?i)(?<![\w.%+-])([\w.%+-]{{1,64}}{_AT}[a-z0-9-]{{1,63}}(?:{_DOT}[a-z0-9-]{{2,63}}){{1,4}})",
        ),
        ("ip", r"(?i)(?<![\w:])((?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4})(?![\w:])"),
        ("card", r"\b(\d{13,19})\b"),
        ("card", r"\b(?=(\d{4}([ .-])(?:\d{4}\2\d{4}\2\d{4}|\d{6}\2\d{5}))\b)"),
        (
            "phone",
            r"(?<![\w+])((?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4})\b",
        ),
        ("phone", r"\b(0\d{1,4}(?:[ ./-]\d{2,8}){1,4})\b"),
        ("national_id", r"\b(\d{3}([ -]?)\d{2}\2\d{4})\b"),
        ("iban", r"\b([A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?)\b"),
        ("secret", r"""[a-zA-Z]["']? ?[=:] ?["']?([^\s"',;]{5,}[^\s"',;.])"""),
        ("secret", r"(?<![\w-])((?=[A-Za-z_-]*+\d|AKIA)[\w-]{20,}+)"),
    ]
]
# Per-line prefilter: no pattern matches across lines, and each requires one of these characters or words.
_PREFILTER_CHARS = re.compile(r"[0-9@=:\[(]")
_PREFILTER_WORDS = re.compile(r" at [a-z-]+(?: dot |\.[a-z-])|akia")


def find_candidate_spans(text: str) -> Iterator[tuple[str, int, int, bool]]:
    """Yield (kind, start, end, is_strict) for each candidate. Offsets are in code points, and the end is exclusive.

    Candidates may overlap. A loose match is dropped only if a strict match has exactly the same span.
    """
    offset = 0
    for line in text.split("\n"):
        if _PREFILTER_CHARS.search(line) or _PREFILTER_WORDS.search(line.lower()):
            strict_matches = list(_find_strict_matches(line))
            strict_spans = {(start, end) for _, start, end in strict_matches}
            loose_matches = {
                (kind, *match.span(1))
                for kind, pattern in _LOOSE_PATTERNS
                for match in pattern.finditer(line)
            }
            for kind, start, end in [
                *strict_matches,
                *sorted(
                    candidate
                    for candidate in loose_matches
                    if candidate[1:] not in strict_spans
                ),
            ]:
                yield kind, offset + start, offset + end, (start, end) in strict_spans
        offset += len(line) + 1


def is_valid_value(kind: str, value: str) -> bool:
    """Return whether a value passes the checksum or range check for its kind. Kinds without a check always pass."""
    digits = _extract_digits(value)
    match kind:
        case "ip" if ":" in value:
            return _is_ipv6(value)
        case "ip":
            return all(
                int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split(".")
            )
        case "card":
            return 14 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0
        case "phone":
            return 10 <= len(digits) <= 15
        case "national_id":
            return (
                "000" < digits[:3] < "900"
                and digits[3:5] != "00"
                and digits[5:] != "0000"
            )
        case "iban":
            return iban_remainder(value.replace(" ", "")) == 1
    return True


def luhn_sum(digits: str) -> int:
    """Compute the Luhn sum, which is a multiple of 10 for a valid card number."""
    return sum(
        sum(divmod(int(digit) << (i % 2), 10))
        for i, digit in enumerate(reversed(digits))
    )


def iban_remainder(iban: str) -> int:
    """Compute the mod-97 checksum, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ipv6(value: str) -> bool:
    try:
        return bool(ipaddress.IPv6Address(value))
    except ValueError:
        return False


def _find_strict_matches(line: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches of each kind that pass validation."""
    # Scanning left from each @ is equivalent to a single email regex, but avoids quadratic time on long words.
    search_start = 0
    for domain in _DOMAIN.finditer(line):
        start = search_start + len(
            line[search_start : domain.start()].rstrip(_LOCAL_PART)
        )
        if start < domain.start():
            yield "email", start, domain.end()
        search_start = domain.end() if start < domain.start() else domain.start()
    for kind, pattern in _STRICT_PATTERNS.items():
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(line)
            if is_valid_value(kind, match[0])
        )
