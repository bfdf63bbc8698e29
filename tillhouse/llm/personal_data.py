"""PII detection and redaction for plain or obfuscated email addresses, IP addresses, card numbers and phone numbers.

Each text is scanned twice: as is, and after normalising homoglyphs, spelled-out digits and substitutes
for "@" and ".". Matches in the normalised text are mapped back to source offsets. Every scan is linear in
the text length, and no shuffle is needed.
"""

import re
from collections.abc import Iterator
from functools import reduce
from itertools import chain
from string import ascii_letters, digits
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import select_keyed_texts
from tillhouse.llm.transducers import TRANSDUCERS, deobfuscate
from tillhouse.llm.workers import Batches, map_batches, ship_package, rebatch_by_size

PII_KINDS = ("email", "ip", "card", "phone")

LOCAL_PART_CHARACTERS = ascii_letters + digits + "._%+-"
ACCENTED_LETTERS = "".join(filter(str.isalpha, map(chr, range(0xC0, 0x180))))
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
CARD_DIGITS = range(12, 20)
PHONE_DIGITS = range(9, 16)

SPANS_DDL = "array<struct<kind:string, start:long, end:long, disguised:boolean>>"
SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "disguised": pa.bool_(),
        }
    )
)


class Span(NamedTuple):
    """A PII match as code point offsets into the source text; `end` is exclusive."""

    kind: str
    start: int
    end: int
    disguised: bool = False


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Return (`doc_id`, `spans`) for each row, with spans sorted by start, then kind. Null or empty text has no spans.

    Spans of different kinds may overlap, and a `disguised` span may overlap a plain match within it.
    """

    def find_spans(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "spans": pa.array(_search(batch["text"]), SPANS_ARROW_TYPE),
                }
            )

    return map_batches(
        select_keyed_texts(documents).drop("key"),
        find_spans,
        f"doc_id long, spans {SPANS_DDL}",
    )


def redact_personal_data(documents: DataFrame) -> DataFrame:
    """Replace each PII span in `text` with `[EMAIL]`, `[IP]`, `[CARD]` or `[PHONE]`.

    Overlapping spans are merged and labelled with the first span's kind. Null text becomes an empty string.
    Other columns are neither scanned nor modified.
    """

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        chunks = (
            batch["text"]
            for batch in rebatch_by_size([pa.record_batch({"text": texts})])
        )
        redacted = (
            map(_redact_spans, chunk.to_pylist(), _search(chunk)) for chunk in chunks
        )
        return pa.array(chain.from_iterable(redacted), pa.string())

    ship_package(documents.sparkSession)
    return documents.withColumn("text", redact(F.coalesce("text", F.lit(""))))


def find_pii_spans(text: str) -> list[Span]:
    """Return the spans of all plain and obfuscated identifiers in a text."""
    plain_matches = set(_find_identifiers(text, LOCAL_PART_CHARACTERS))
    spans = [
        Span(*match, match not in plain_matches)
        for match in plain_matches.union(_find_obfuscated_identifiers(text))
    ]
    return sorted(
        spans, key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end)
    )


def _search(texts: pa.Array) -> list[list[Span]]:
    """Run `find_pii_spans` on each text, skipping those that cannot match: no digit, no "@" and nothing to normalise."""
    prefilters = ["[0-9@]", *(transducer.pattern.pattern for transducer in TRANSDUCERS)]
    candidate_mask = reduce(
        pc.or_,
        (
            pc.match_substring_regex(texts, pattern, ignore_case=True)
            for pattern in prefilters
        ),
    )
    return [
        find_pii_spans(text.as_py()) if is_candidate else []
        for text, is_candidate in zip(texts, candidate_mask.to_pylist())
    ]


def _find_identifiers(
    text: str, local_part_characters: str
) -> Iterator[tuple[str, int, int]]:
    # Anchor email matching on "@": trying every start position is quadratic on long words.
    search_start = 0
    for domain in DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(local_part_characters)
        )
        search_start = domain.start() + 1
        if start < domain.start():
            search_start = domain.end()
            yield "email", start, domain.end()
    for kind, pattern, is_valid in (
        ("ip", IP, _is_ip),
        ("card", CARD, _is_card),
        ("phone", PHONE, _is_phone),
    ):
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _find_obfuscated_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    normalized, to_source_span = deobfuscate(text)
    for kind, start, end in _find_identifiers(
        normalized, LOCAL_PART_CHARACTERS + ACCENTED_LETTERS
    ):
        if kind != "email" or re.fullmatch(
            "[A-Za-z]{2,}", normalized[start:end].rpartition(".")[2]
        ):
            yield kind, *to_source_span(start, end)
    # Spelling out a phone-length number suggests deliberate obfuscation, so no country code is required.
    for match in CARD.finditer(normalized):
        start, end = to_source_span(*match.span())
        has_country_code = normalized[match.start() - 1 : match.start()] == "+"
        if (
            end - start > 2 * len(match[0])
            and _is_phone(match[0])
            and not (has_country_code or _is_card(match[0]))
        ):
            yield "phone", start, end


def _extract_digits(number: str) -> list[int]:
    return [int(character) for character in number if character.isdigit()]


def _is_ip(address: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in address.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(number: str) -> bool:
    digit_values = _extract_digits(number)
    luhn_sum = sum(digit_values[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digit_values[-2::-2]
    )
    return len(digit_values) in CARD_DIGITS and luhn_sum % 10 == 0


def _is_phone(number: str) -> bool:
    return len(_extract_digits(number)) in PHONE_DIGITS


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for span in spans:
        if span.start >= position:
            parts += text[position : span.start], f"[{span.kind.upper()}]"
        position = max(position, span.end)
    return "".join([*parts, text[position:]])
