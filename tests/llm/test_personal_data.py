"""Tests for PII detection: plain identifiers against reference regexes, obfuscated ones against known offsets.

All addresses and numbers are synthetic test data.
"""

import hashlib
import random
import re
import time

import pytest

from tests.comparison import to_sorted_rows
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
)
from tillhouse.llm.personal_data import (
    PII_KINDS,
    find_personal_data,
    redact_personal_data,
    find_pii_spans,
)
from tillhouse.llm.queries import personal_data_spans
from tillhouse.llm.transducers import deobfuscate

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

OBFUSCATED_CASES = [
    ("email", "jo [at] example [dot] com"),
    ("email", "jo(at)example(dot)org"),
    ("email", "jo dot doe AT mail DOT example DOT com"),
    ("email", "jo.60 at mail1.example.com"),
    ("email", "jo @ example . com"),
    ("email", "jо＠ехаmple．com"),
    ("email", "j\u200bo@exam\u00adple.com"),
    ("email", "oﬃce{at}example.com"),
    ("email", "zoé@example.com"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "one nine two dot zero dot two dot one seven"),
    ("ip", "１９２．０．２．１７"),
    ("card", "four one one one " + "1111 1111 111 one"),
    ("card", "𝟒𝟏𝟏𝟏 ١١١١ 1111 1111"),
    ("phone", "plus one two zero two five five five zero one four three"),
    ("phone", "+1 (202) five five five-0143"),
    ("phone", "null drei null zwei drei eins zwei fünf null eins"),
]


def find_reference_spans(text):
    spans = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            luhn_sum = sum(
                sum(map(int, str(digit * (1 + n % 2))))
                for n, digit in enumerate(reversed(digits))
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 12 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda span: (span[1], PII_KINDS.index(span[0])))


def test_plain_spans_match_reference_patterns():
    rng = random.Random(0)
    fragments = [
        *"ab@@..-_+ ()é01",
        "a.b",
        "255",
        "256",
        "007",
        "1.2.",
        "4111 1111",
        "11111111",
        "+1 202",
    ]
    seen_kinds = set()
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 16)))
        plain_spans = [span[:3] for span in find_pii_spans(text) if not span.disguised]
        assert plain_spans == find_reference_spans(text), text
        seen_kinds.update(span[0] for span in plain_spans)
    assert seen_kinds == set(PII_KINDS)


def test_obfuscated_spans_map_to_source_offsets(spark):
    prefix = "😀 ﬁrst\u200b — write to: "
    documents = make_documents(
        spark,
        [
            (n, f"{prefix}{text}, thanks")
            for n, (_, text) in enumerate(OBFUSCATED_CASES)
        ],
    )
    for (_, spans), (kind, text) in zip(
        to_sorted_rows(find_personal_data(documents)), OBFUSCATED_CASES, strict=True
    ):
        assert [span[:3] for span in spans if span.disguised] == [
            (kind, len(prefix), len(prefix + text))
        ], text


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.com for more.",
        "We met at the dot com fair. At noon . Then we left.",
        "One, two, three, four, five: count along.",
        "un 4111111111111112 de plus",
        "Version 1.2.3 costs 1,299.00 at most.",
        "Привет, как дела? Всё хорошо.",
    ],
)
def test_clean_text_has_no_false_positives(text):
    assert find_pii_spans(text) == []


def test_deobfuscate_maps_each_character_to_source_span():
    text = "aﬁ\u200bb [at] c"
    normalized, source_span = deobfuscate(text)
    assert normalized == "afib@c"
    assert [text[slice(*source_span(n, n + 1))] for n in range(len(normalized))] == [
        "a",
        "ﬁ",
        "ﬁ",
        "b",
        " [at] ",
        "c",
    ]


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "@a", "a@a.", "+1", " at a", "-at-a.", "one ", "(", "ﬁ"]
)
def test_repetitive_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    find_pii_spans(unit * 50_000)
    assert time.process_time() - start_time < 10


def test_redaction_handles_edge_case_rows(spark):
    text = "Mail zoé.x@example.com or call +1 202 555 0143 from 192[.]0[.]2[.]1"
    redacted = redact_personal_data(
        make_documents(spark, [*EDGE_CASE_ROWS, (20, "x " * 100_000 + text)])
    )
    expected = [(20, "x " * 100_000 + "Mail [EMAIL] or call [PHONE] from [IP]")]
    expected += [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    assert to_sorted_rows(redacted) == sort_rows(
        (*row, *["extra"] * len(CLASHING_COLUMNS)) for row in expected
    )


def test_handles_empty_input(spark):
    assert find_personal_data(make_documents(spark, [])).count() == 0


def test_corpus_spans_match_reference(spark, corpus_dir, corpus_rows):
    for actual, (doc_id, text) in zip(
        to_sorted_rows(personal_data_spans(spark, corpus_dir)),
        sorted(corpus_rows),
        strict=True,
    ):
        spans = find_reference_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in PII_KINDS]
        assert actual[:-1] == (
            doc_id,
            *counts,
            hashlib.sha256(",".join(serialized_spans).encode()).hexdigest(),
        )
        assert set(serialized_spans) <= set(actual[-1].split(",")) and bool(
            serialized_spans
        ) == bool(actual[-1])
