"""Deobfuscate identifiers in text while tracking each character's source offset."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

# (start, end, replacement), with offsets into the source text.
Edit = tuple[int, int, str]

# Cyrillic letters, Greek letters and punctuation, mapped to their ASCII lookalikes.
HOMOGLYPHS = {
    **dict(
        zip(
            "аеорсухіјѕԁһӏԛԝАВЕКМНОРСТУХІЈЅ",
            "aeopcyxijsdhlqwABEKMHOPCTYXIJS",
            strict=True,
        )
    ),
    **dict(zip("αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aikvopuABEZHIKMNOPTYX", strict=True)),
    **dict(zip("‐‒–—−。·", "-----..", strict=True)),
}

# The digits from 0 to 9 in English, French, German and Spanish.
SPELLED_DIGITS = {
    word: str(digit)
    for language in (
        "zero one two three four five six seven eight nine",
        "zéro un deux trois quatre cinq six sept huit neuf",
        "null eins zwei drei vier fünf sechs sieben acht neun",
        "cero uno dos tres cuatro cinco seis siete ocho nueve",
    )
    for digit, word in enumerate(language.split())
}

AT_WORDS = "at|arobase|arroba"
DOT_WORDS = "dot|punkt|punto"


def _compile(pattern: str) -> re.Pattern:
    return re.compile(pattern, re.ASCII | re.IGNORECASE)


def _bracketed_pattern(words: str) -> str:
    return rf" ?[\[({{<] ?(?:{words}) ?[\])}}>] ?"


OBFUSCATED_AT = _bracketed_pattern(f"{AT_WORDS}|@") + "| @ "
OBFUSCATED_DOT = (
    _bracketed_pattern(rf"{DOT_WORDS}|point|\.") + f"|[ _-](?:{DOT_WORDS})[ _-]"
)
BARE_AT = f"[ _-](?:{AT_WORDS})[ _-]"
HOST = r"[a-z0-9-]{1,63}(?:\.[a-z0-9-]{1,63}){0,4}"
DIGIT = _compile("|".join(["[0-9]", *sorted(SPELLED_DIGITS, key=len, reverse=True)]))


class Transducer(NamedTuple):
    """A regex rewrite rule. Patterns avoid lookarounds so that Arrow can match them against whole batches."""

    pattern: re.Pattern
    edits: Callable[[re.Match], Iterator[Edit]]

    def apply(self, text: str) -> tuple[str, "OffsetMap"]:
        """Return the rewritten text and an offset map back to the input."""
        parts, changes, read_pos, write_pos = [], [], 0, 0
        for match in self.pattern.finditer(text):
            for start, end, replacement in self.edits(match):
                parts += text[read_pos:start], replacement
                write_pos += start - read_pos
                if len(replacement) != end - start:
                    changes.append(
                        (write_pos, write_pos + len(replacement), start, end)
                    )
                read_pos = end
                write_pos = write_pos + len(replacement)
        return "".join([*parts, text[read_pos:]]), OffsetMap(changes)


class OffsetMap(NamedTuple):
    """Stores (new_start, new_end, old_start, old_end) for each edit that changed the text's length."""

    changes: list[tuple[int, int, int, int]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a span of the rewritten text back to its span in the source text."""
        return self._origin(start)[0], self._origin(end - 1)[1]

    def _origin(self, position: int) -> tuple[int, int]:
        index = bisect_right(self.changes, position, key=lambda change: change[0])
        _, new_end, old_start, old_end = (
            self.changes[index - 1] if index else (0, 0, 0, 0)
        )
        if position < new_end:
            return old_start, old_end
        return old_end + position - new_end, old_end + position - new_end + 1


@lru_cache(maxsize=2**16)
def _fold_to_ascii(character: str) -> str:
    if unicodedata.category(character) == "Cf":
        return ""
    if character.isdecimal():
        return str(int(character))
    folded = "".join(
        HOMOGLYPHS.get(part, part) for part in unicodedata.normalize("NFKC", character)
    )
    return folded if folded.isascii() else character


def _rewrite_homoglyphs(match: re.Match) -> Iterator[Edit]:
    folded = list(map(_fold_to_ascii, match[0]))
    if set(map(len, folded)) == {1}:
        yield *match.span(), "".join(folded)
    else:
        yield from (
            (position, position + 1, text)
            for position, text in enumerate(folded, match.start())
        )


def _rewrite_bare_at(match: re.Match) -> Iterator[Edit]:
    if (match["host"] or "").lower() not in ("a", "the"):
        yield *match.span("before_dot" if match["before_dot"] else "after_name"), "@"


def _rewrite_separators(match: re.Match) -> Iterator[Edit]:
    yield *match.span(), "@" if match["at"] else "."


def _rewrite_spelled_digits(match: re.Match) -> Iterator[Edit]:
    digits = list(DIGIT.finditer(match.string, *match.span("number")))
    spelled_digits = [digit for digit in digits if not digit[0].isdigit()]
    # Treat a single spelled-out digit at either end of a number as ordinary prose.
    if spelled_digits in ([digits[0]], [digits[-1]]) and not match["plus"]:
        return
    if match["plus"]:
        yield *match.span("plus"), "+"
    for digit, next_digit in pairwise([*digits, None]):
        end = digit.end()
        if next_digit and not (digit[0] + next_digit[0]).isdigit():
            end = (
                next_digit.start()
                if match.string[end : next_digit.start()] in (" ", ", ", "-")
                else end
            )
        yield digit.start(), end, SPELLED_DIGITS.get(digit[0].lower(), digit[0])


TRANSDUCERS = (
    Transducer(_compile(r"[^\x00-\x7f\xc0-\xff]+"), _rewrite_homoglyphs),
    # A bare "at" counts as obfuscation only before an obfuscated dot, or between a username and a hostname.
    Transducer(
        _compile(
            rf"(?P<before_dot>{BARE_AT})(?P<host>{HOST})(?:{OBFUSCATED_DOT})"
            rf"|[a-z](?:[._][a-z]{{2,40}}|[._]?[0-9]{{1,9}})(?P<after_name>{BARE_AT})[a-z0-9-]{{1,63}}\.[a-z]"
        ),
        _rewrite_bare_at,
    ),
    Transducer(
        _compile(rf"(?P<at>{OBFUSCATED_AT})|{OBFUSCATED_DOT}| \. "), _rewrite_separators
    ),
    Transducer(
        _compile(
            rf"\b(?P<plus>plus )?(?P<number>(?:{DIGIT.pattern})(?:[ ().,-]{{0,3}}(?:{DIGIT.pattern})){{3,}})"
        ),
        _rewrite_spelled_digits,
    ),
)


def deobfuscate(text: str) -> tuple[str, Callable[[int, int], tuple[int, int]]]:
    """Return the deobfuscated text and a function that maps its spans back to the input text."""
    offset_maps = []
    for transducer in TRANSDUCERS:
        text, offset_map = transducer.apply(text)
        offset_maps.append(offset_map)

    def to_source_span(start: int, end: int) -> tuple[int, int]:
        for offset_map in reversed(offset_maps):
            start, end = offset_map.source_span(start, end)
        return start, end

    return text, to_source_span
