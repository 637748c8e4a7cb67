"""What a secret scan looks at within a task: the matches of fixed rules, and the candidates.

A *token* is a run of letters, digits and ``+/_-``, with other symbols allowed between two of these
and ``=`` as padding at the end. It is a *candidate* if it has 8 characters and is no plain word,
or if it has 16. A plain word has only letters, and no capital after a small one. The password in
an address of the form ``scheme://user:password@host`` is a candidate whatever it looks like.
"""

import re
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from pricepanel.llm.arrays import lengths_to_offsets
from pricepanel.llm.char_network import Snippet

MIN_LENGTH, MIN_WORD_LENGTH = 8, 16
BYTES_BEFORE, BYTES_AFTER = 24, 8


class SecretRule(NamedTuple):
    """A pattern whose group is a secret if it is long enough. No match lacks all the ``cues``."""

    pattern: re.Pattern
    min_length: int
    cues: tuple[bytes, ...] = (b"",)


# A value assigned to a telling name, a cloud access key id, and a long hexadecimal number.
RULES = {
    "assign": SecretRule(
        re.compile(
            rb"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
            re.IGNORECASE,
        ),
        6,
        (b":", b"="),
    ),
    "access": SecretRule(re.compile(rb"(AKIA[A-Z0-9]+)"), 20),
    "hex": SecretRule(re.compile(rb"([0-9a-f][0-9a-f]{23,})"), 24),
}

_URL_PASSWORD_PATTERN = re.compile(rb"://[\w.%+-]*:([!#-.0-?A-~]+)@")


def _byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode())).astype(np.uint8)


_CORE, _INNER, _SMALL, _CAPITAL = 1, 2, 4, 8
_BYTE_CLASSES = bytes(
    _CORE * _byte_mask(string.ascii_letters + string.digits + "+/_-")
    | _INNER * _byte_mask(".!@#$%^*~")
    | _SMALL * _byte_mask(string.ascii_lowercase)
    | _CAPITAL * _byte_mask(string.ascii_uppercase)
)


def find_rule_matches(text: bytes) -> Iterator[tuple[str, int, int, int]]:
    """Rule by rule, each secret's kind and byte range, and where the whole match starts."""
    for kind, rule in RULES.items():
        if any(cue in text for cue in rule.cues):
            for match in rule.pattern.finditer(text):
                if len(match[1]) >= rule.min_length:
                    yield kind, *match.span(1), match.start()


def find_candidates(texts: Sequence[bytes]) -> list[tuple[int, int, int]]:
    """The number of the text and the byte range of every candidate, in order."""
    data = b"\n".join([b"", *texts, b"\n\n"])
    classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8)
    inside = (classes & _CORE).view(bool)
    inside[1:-1] |= (classes[1:-1] == _INNER) & inside[:-2] & inside[2:]
    passwords = [match.span(1) for match in _URL_PASSWORD_PATTERN.finditer(data)]
    for start, stop in passwords:
        inside[start:stop], inside[stop] = True, False
    starts, stops = (np.flatnonzero(inside[1:] != inside[:-1]) + 1).reshape(-1, 2).T
    is_password = np.zeros(len(starts), bool)
    is_password[starts.searchsorted([start for start, _ in passwords])] = True
    long_enough = (stops - starts >= MIN_LENGTH) | is_password
    starts = starts[long_enough]
    stops = stops[long_enough]
    is_password = is_password[long_enough]

    is_odd = inside & (classes < _SMALL)
    is_odd[1:] |= (classes[1:] == _CORE | _CAPITAL) & (classes[:-1] == _CORE | _SMALL)
    odd = is_odd.nonzero()[0]
    is_word = odd.searchsorted(stops) == odd.searchsorted(starts)
    chosen = is_password | ~is_word | (stops - starts >= MIN_WORD_LENGTH)
    starts, stops = starts[chosen], stops[chosen]

    padded = stops
    for _ in range(2):
        padded = padded + (np.frombuffer(data, np.uint8)[padded] == ord("="))
    stops = np.where(inside[padded], stops, padded)
    offsets = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
    rows = offsets.searchsorted(starts, "right") - 1
    spans = rows, starts - offsets[rows], stops - offsets[rows]
    return list(zip(*(column.tolist() for column in spans)))


def extract_snippet(text: bytes, start: int, stop: int) -> Snippet:
    """A candidate with its context."""
    first = max(start - BYTES_BEFORE, 0)
    last = stop + BYTES_AFTER
    return text[first:start], text[start:stop], text[stop:last]
