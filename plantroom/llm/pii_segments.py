"""Candidate segment generation and segment-level feature extraction for PII detection."""

import re
from collections.abc import Iterator
from functools import lru_cache

from plantroom.llm.pii_patterns import extract_digits, find_pattern_spans
from plantroom.llm.semi_crf import Lattice

MAX_ENTITY_TOKENS = 16
MAX_ENTITY_WORDS = 6

# Honorifics and phrases that introduce a name.
TITLES = (
    "Mr",
    "Mrs",
    "Ms",
    "Dr",
    "Prof",
    "Herr",
    "Frau",
    "Monsieur",
    "Madame",
    "Señor",
    "Señora",
)
INTRODUCTIONS = ("Dear", "name is", "Name:", "Name ist", "m'appelle", "me llamo")

_NAME_PREFIX_REGEX = rf"\b(?:(?:{'|'.join(TITLES)})\.?|{'|'.join(INTRODUCTIONS)}) "

# Every entity kind contains or follows one of these triggers. The pattern is valid for both Python and RE2.
TRIGGER_REGEX = f"[0-9@]|{_NAME_PREFIX_REGEX}"

_CONTEXT_CHARS = 64
_TRIGGER = re.compile(TRIGGER_REGEX)
_ENDS_WITH_NAME_PREFIX = re.compile(rf"{_NAME_PREFIX_REGEX}\Z")
_TOKEN = re.compile(r"[^\W_]+|\S")
_WORD = re.compile(r"\S+")
_REST_OF_WORD = re.compile(r"\S*")
_RUNS = re.compile(r"(.)\1+")
_LETTER_RUNS = re.compile(r"([Aa])\1+")


def find_candidate_passages(text: str) -> Iterator[tuple[int, int]]:
    """Yield disjoint, word-aligned ranges around trigger matches. Text outside them contains no candidates."""
    trigger = _TRIGGER.search(text)
    end = 0
    while trigger:
        start = max(end, trigger.start() - _CONTEXT_CHARS)
        while start > end and not text[start - 1].isspace():
            start -= 1
        end = trigger.start()
        while trigger and trigger.start() <= end + _CONTEXT_CHARS:
            if trigger.end() + _CONTEXT_CHARS > end:
                end = _REST_OF_WORD.match(
                    text, min(len(text), trigger.end() + _CONTEXT_CHARS)
                ).end()
            trigger = _TRIGGER.search(text, trigger.end())
        yield start, end


def tokenize(text: str, start: int, end: int) -> Iterator[tuple[int, int, int, bool]]:
    """Yield ``(start, end, word_index, is_candidate)`` for each alphanumeric run or other non-space character.

    ``is_candidate`` is true if the enclosing word contains an upper-case letter, a digit or ``@``.
    """
    for word_index, word in enumerate(_WORD.finditer(text, start, end)):
        is_candidate = (
            word[0] != word[0].lower()
            or "@" in word[0]
            or any(map(str.isdigit, word[0]))
        )
        for token in _TOKEN.finditer(text, *word.span()):
            yield *token.span(), word_index, is_candidate


def build_lattice(text: str, tokens: list[tuple[int, int, int, bool]]) -> Lattice:
    """Build the lattice of candidate segments and their features.

    A segment is a length-limited run of tokens on one line whose words all contain an upper-case letter,
    a digit or ``@``.
    """
    words = [text[start:end] for start, end, _, _ in tokens]
    lowercased = ["", "", "", *(word[:24].lower() for word in words), ""]
    right_features = [
        (
            _right_boundary_features(word, text[end : end + 2])
            if is_candidate and word.isalnum()
            else None
        )
        for word, (_, end, _, is_candidate) in zip(words, tokens)
    ]
    segments, features = [], []
    for first, (start, _, word_index, is_candidate) in enumerate(tokens):
        if not is_candidate or not (words[first].isalnum() or words[first] in "+("):
            continue
        left_features = _left_boundary_features(
            words[first], text[max(0, start - 2) : start], lowercased[first : first + 3]
        )
        has_name_prefix = bool(
            _ENDS_WITH_NAME_PREFIX.search(text, max(0, start - 16), start)
        )
        for last in range(first, min(len(tokens), first + MAX_ENTITY_TOKENS)):
            _, end, last_word_index, is_candidate = tokens[last]
            if (
                not is_candidate
                or last_word_index - word_index >= MAX_ENTITY_WORDS
                or "\n" in (span := text[start:end])
            ):
                break
            if right_features[last]:
                span_features = _span_features(span)
                segments.append((first, last + 1))
                context_features = (
                    f"{left_features[0]} {span_features[0]}",
                    f"introduced {has_name_prefix}",
                    f"{has_name_prefix} {span_features[2]}",
                )
                features.append(
                    (
                        *span_features,
                        *left_features,
                        *right_features[last],
                        *context_features,
                    )
                )
    return Lattice(len(tokens), segments, features)


def _span_features(span: str) -> tuple[str, ...]:
    char_classes = span.translate(_CHAR_CLASSES)
    shape = _RUNS.sub(_first_character, char_classes)
    num_digits = len(extract_digits(span))
    matched_kinds = [
        kind for kind, *bounds in find_pattern_spans(span) if bounds == [0, len(span)]
    ]
    looks_random = (
        " " not in span
        and shape.count("9") > 2
        and len(shape) > 7
        and len(span) > num_digits + shape.count("9")
    )
    return (
        f"shape {shape if len(shape) < 18 and not (looks_random and span.isalnum()) else 'long'}",
        f"digit groups {_LETTER_RUNS.sub(_first_character, char_classes) if len(span) < 25 and not looks_random else ''}",
        f"classes {''.join(sorted(set(shape)))}",
        f"pattern {matched_kinds}",
        f"digits {min(num_digits, 20)} {bool(matched_kinds)}",
        f"length {len(span).bit_length()} {looks_random}",
        f"words {span.count(' ')}",
    )


def _left_boundary_features(
    word: str, left_context: str, prev_tokens: list[str]
) -> tuple[str, ...]:
    prev_word = next((token for token in reversed(prev_tokens) if token.isalnum()), "")
    return (
        f"after word {prev_word if prev_word.isalpha() else ''}",
        f"after characters {left_context.translate(_CHAR_CLASSES)}",
        f"first {_token_shape(word[:12])}",
    )


def _right_boundary_features(word: str, right_context: str) -> tuple[str, ...]:
    return (
        f"last word {word.lower() if word.isalpha() and len(word) < 12 else ''}",
        f"before characters {right_context.translate(_CHAR_CLASSES)}",
        f"last {_token_shape(word[-12:])}",
    )


@lru_cache(maxsize=4096)
def _token_shape(word: str) -> str:
    return _RUNS.sub(_first_character, word.translate(_CHAR_CLASSES))[:4]


def _first_character(match: re.Match) -> str:
    return match[1]


class _CharClassTable(dict):
    """A ``str.translate`` table mapping upper case to A, other letters to a, digits to 9 and whitespace to a space."""

    def __missing__(self, code_point: int) -> str:
        char = chr(code_point)
        predicates = {
            "A": char.isupper,
            "a": char.isalpha,
            "9": char.isdigit,
            " ": char.isspace,
        }
        return self.setdefault(
            code_point,
            next((name for name, predicate in predicates.items() if predicate()), char),
        )


_CHAR_CLASSES = _CharClassTable()
