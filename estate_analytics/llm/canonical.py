"""Normalise text into templates, replacing numbers, names and units with typed slots, and hash their sliding windows.

A token is a 64-bit hash of its lowercase spelling. The two lowest bits hold its type, and the next two hold flags
that :func:`iter_tokenizations` reads and then clears.
"""

from collections.abc import Callable, Iterator
from itertools import starmap

import numpy as np
import regex
import xxhash

WORD, NUMBER, NAME, UNIT = range(4)
# Name and number flags. OPEN: no terminating punctuation, so the next token may continue it. IN_LETTERS: alphabetic.
OPEN, IN_LETTERS = 4, 8
# Maximum words per slot. A longer run of capitalised words is treated as a heading rather than a name.
SLOT_WORDS = 4
TOKEN_TYPE = np.dtype("<i8")
MULTIPLIER = 0x2545F4914F6CDD1D
MULTIPLIER_INVERSE = np.uint64(pow(MULTIPLIER, -1, 1 << 64)).astype(TOKEN_TYPE)

# English numerals.
NUMBER_WORDS = frozenset(
    """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
    half""".split()
)
# Singular units of length, mass, volume, time, speed, currency and proportion. They are slots only next to a number.
UNIT_WORDS = frozenset(
    """mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch inches foot feet ft
    yard mile mg g kg gram kilogram ton tonne ounce oz pound lb ml l liter litre gallon cup ms sec second min minute h
    hr hour day week month year mph kph $ € £ ¥ cent dollar euro yen usd eur gbp % percent ° degree""".split()
)
# Words that often start a sentence or question, so capitalisation does not mark them as names.
COMMON_WORDS = frozenset(
    """a an the this that these those each every some all i you he she it we they my your his her its our their there
    what which who when where why how if then and but or so as at by for from in of on to with after before is are was
    were do does did can will find calculate compute solve suppose given let""".split()
)

_SINGULARS = {unit + suffix: unit for suffix in ("s", "") for unit in UNIT_WORDS}
_TOKEN_PATTERN = regex.compile(
    r"(\d+(?:[.,:/]\d+)*|\p{L}[\p{L}\p{M}]*|[$€£¥%°])(?=(.?))"
)


def encode_words(words: list[str]) -> list[bytes]:
    """Encode each word as zero or more tokens, e.g. two for "5km," and none for a dash."""
    return [
        (
            _encode_token(stem, word[len(stem) :])
            if (stem := word.rstrip(".,")).isalpha()
            else b"".join(starmap(_encode_token, _TOKEN_PATTERN.findall(word)))
        )
        for word in words
    ]


def _encode_token(spelling: str, following: str) -> bytes:
    normalised = spelling.casefold()
    if normalised in NUMBER_WORDS or normalised[0].isdigit():
        tag_bits = NUMBER | _token_flags(normalised, following)
    elif normalised in _SINGULARS:
        tag_bits = UNIT
        normalised = _SINGULARS[normalised]
    elif spelling.istitle() and len(spelling) > 1 and normalised not in COMMON_WORDS:
        tag_bits = NAME | _token_flags(normalised, following)
    else:
        tag_bits = WORD
    return (xxhash.xxh64_intdigest(normalised) & ~15 | tag_bits).to_bytes(8, "little")


def _token_flags(spelling: str, following: str) -> int:
    return OPEN * (following in ("", "-")) | IN_LETTERS * spelling[0].isalpha()


def iter_tokenizations(encoded: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a text's original tokenization and, if different, one with multi-word names and numbers merged.

    Merging lets "Mary Jane Smith" or "twenty-five" fill a single slot. The original is always yielded too, so that
    a wrong name boundary cannot hide a verbatim copy. Each result is ``(tokens, bounds)``, where token i spans the
    original tokens from ``bounds[i]`` to ``bounds[i + 1]`` (exclusive).
    """
    raw_tokens = np.frombuffer(encoded, TOKEN_TYPE)
    tokens = raw_tokens & ~(OPEN | IN_LETTERS)
    types = raw_tokens & 3
    yield tokens, np.arange(len(tokens) + 1)
    is_continuation = (
        (raw_tokens[:-1] & OPEN > 0)
        & (raw_tokens[1:] & IN_LETTERS > 0)
        & (types[:-1] == types[1:])
    )
    if not is_continuation.any():
        return
    is_run_start = np.concatenate([[True], ~is_continuation])
    run_lengths = np.diff(np.flatnonzero(is_run_start), append=len(tokens))
    starts = np.flatnonzero(
        is_run_start | np.repeat(run_lengths > SLOT_WORDS, run_lengths)
    )
    if len(starts) < len(tokens):
        yield np.add.reduceat(tokens - types, starts) + types[starts], np.append(
            starts, len(tokens)
        )


def slot_types(tokens: np.ndarray) -> np.ndarray:
    """Return the slot type of each token in a text, or ``WORD`` (zero) for a literal word."""
    types = tokens & 3
    is_number = np.concatenate([[False], types == NUMBER, [False]])
    return np.where((types == UNIT) & ~is_number[:-2] & ~is_number[2:], WORD, types)


def window_hashes(tokens: np.ndarray, types: np.ndarray, width: int) -> np.ndarray:
    """Return the template hash of each sliding window of ``width`` tokens.

    A window that is mostly slots has too few literal words to be distinctive, so its hash includes the slot values.
    :func:`widened_windows` allows it to match when the values differ.
    """
    if len(tokens) < width:
        return tokens[:0]
    powers = np.full(width, MULTIPLIER, TOKEN_TYPE).cumprod()
    hashes = np.correlate(np.where(types == WORD, tokens, types), powers)
    slots_before = np.concatenate([[0], np.cumsum(types != WORD)])
    mostly_slots = 2 * (slots_before[width:] - slots_before[:-width]) > width
    return (
        np.where(mostly_slots, np.correlate(tokens, powers), hashes)
        if mostly_slots.any()
        else hashes
    )


def widened_windows(types: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return starts and exclusive ends of mostly-slot windows, widened to hold ``ceil(width / 2)`` literal words.

    A question may begin or end with slots, so each window is widened once forwards and once backwards where possible.
    Together with the fixed-width windows, these fully cover any text that has that many literal words.
    """
    literal_positions = np.flatnonzero(types == WORD)
    min_literals = (width + 1) // 2
    literals_before = np.concatenate([[0], np.cumsum(types == WORD)])
    starts = np.flatnonzero(
        literals_before[width:] - literals_before[:-width] < min_literals
    )
    forward_starts = starts[
        literals_before[starts] + min_literals <= len(literal_positions)
    ]
    backward_ends = starts[literals_before[starts + width] >= min_literals] + width
    return (
        np.concatenate(
            [
                forward_starts,
                literal_positions[literals_before[backward_ends] - min_literals],
            ]
        ),
        np.concatenate(
            [
                literal_positions[literals_before[forward_starts] + min_literals - 1]
                + 1,
                backward_ends,
            ]
        ),
    )


def span_hashes(
    tokens: np.ndarray, types: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the template hash of each ``[start, end)`` span. Prefix sums make the cost independent of span length."""
    powers = np.full(len(tokens), MULTIPLIER, TOKEN_TYPE).cumprod()
    prefix_sums = np.concatenate(
        [[0], np.cumsum(np.where(types == WORD, tokens, types) * powers)]
    )
    return (
        (prefix_sums[ends] - prefix_sums[starts])
        * np.full(len(tokens), MULTIPLIER_INVERSE).cumprod()[starts]
        * MULTIPLIER
    )


def select_windows(
    tokens: np.ndarray,
    types: np.ndarray,
    width: int,
    wanted: Callable[[np.ndarray], np.ndarray],
    widest: float,
) -> list[tuple[int, int, int]]:
    """Return the start, exclusive end and hash of each window whose hash passes the ``wanted`` predicate.

    Includes fixed-width windows and widened windows of at most ``widest`` tokens.
    """
    hashes = window_hashes(tokens, types, width)
    starts = np.flatnonzero(wanted(hashes))
    windows = list(
        zip(starts.tolist(), (starts + width).tolist(), hashes[starts].tolist())
    )
    if widest > width:
        starts, ends = widened_windows(types, width)
        if len(starts):
            hashes = span_hashes(tokens, types, starts, ends)
            selected = np.flatnonzero(wanted(hashes) & (ends - starts <= widest))
            windows += sorted(
                set(
                    zip(
                        starts[selected].tolist(),
                        ends[selected].tolist(),
                        hashes[selected].tolist(),
                    )
                )
            )
    return windows


def screen(
    texts: list[bytes],
    widths: list[int],
    wanted: Callable[[np.ndarray], np.ndarray],
    widest: float = 0,
) -> list[bytes]:
    """Prefilter encoded texts, emptying those where no :func:`select_windows` match starts in any tokenization.

    Hashing a whole batch is much cheaper than hashing each text separately. Texts are joined with a literal word
    token as the separator, so each keeps the slots and windows it would have on its own.
    """
    end_offsets = np.cumsum([len(text) // TOKEN_TYPE.itemsize + 1 for text in texts])
    is_candidate = np.zeros(len(texts), bool)
    for tokens, bounds in iter_tokenizations(bytes(TOKEN_TYPE.itemsize).join(texts)):
        types = slot_types(tokens)
        for width in widths:
            starts = [
                start
                for start, _, _ in select_windows(tokens, types, width, wanted, widest)
            ]
            is_candidate[np.searchsorted(end_offsets, bounds[starts], "right")] = True
    return [text if keep else b"" for text, keep in zip(texts, is_candidate)]


def slot_roles(tokens: np.ndarray) -> np.ndarray:
    """Return each token's role: the index of its first occurrence. Equal roles mean the same pattern of repeats."""
    _, first_indices, inverse_indices = np.unique(
        tokens, return_index=True, return_inverse=True
    )
    return first_indices[inverse_indices]


def hash_template(
    tokens: np.ndarray, types: np.ndarray, roles: np.ndarray, width: int
) -> int:
    """Hash a text's template and slot roles, including slot values only if it has too few literals for any window."""
    is_literal = types == WORD
    return hash_arrays(
        (
            np.where(is_literal, tokens, types)
            if 2 * is_literal.sum() >= width
            else tokens
        ),
        roles[~is_literal],
    )


def hash_arrays(*arrays: np.ndarray) -> int:
    """Hash the arrays' contents to a value that fits in a signed long."""
    return xxhash.xxh64_intdigest(b"".join(array.tobytes() for array in arrays)) >> 1
