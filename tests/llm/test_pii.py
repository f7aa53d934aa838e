"""All names, addresses, numbers and credentials in these tests are synthetic."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plantroom.llm import pii
from plantroom.llm.pii_examples import generate_synthetic_examples
from plantroom.llm.pii_patterns import find_pattern_spans
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    to_multiset,
    make_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

SECRET = "04dbebab91ab85687d33eeaaf9ac699e1188f9aa"
TEXT_FRAGMENTS = [
    *"a@.-+ (0é٣_",
    "a@b.c",
    "@d.e",
    "1.2.",
    "255",
    "256",
    "0007",
    "4111111111111111",
    "+1 555",
]


def reference_pattern_spans(text):
    def is_luhn_valid(digits):
        doubled = "".join(
            str(int(digit) * (1 + index % 2))
            for index, digit in enumerate(digits[::-1])
        )
        return sum(map(int, doubled)) % 10 == 0

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda *_: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda address, _: max(map(int, address.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda _, digits: 14 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda _, digits: 10 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 8).capitalize()}. {generate_text(-doc_id, 9).capitalize()},",
        )
        for doc_id in range(200)
    ]
    return pii.fit_tagger(
        with_conflicting_columns(make_df(spark, rows + make_edge_case_rows()))
    )


@settings(max_examples=1500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14))
def test_linear_scans_match_reference_regexes(fragments):
    assert find_pattern_spans("".join(fragments)) == reference_pattern_spans(
        "".join(fragments)
    )


@pytest.mark.parametrize(
    ("text", "found"),
    [
        (
            "write to jo.doe@example.org, please",
            [("email", "jo.doe@example.org", True)],
        ),
        ("😀 call +1 (555) 555-0142 now", [("phone", "+1 (555) 555-0142", True)]),
        ("or else (212) 555-0188 at night", [("phone", "(212) 555-0188", False)]),
        ("her number 078-05-1120 was stolen", [("national_id", "078-05-1120", False)]),
        (f'set token = "{SECRET}" first', [("secret", SECRET, False)]),
        (
            "we met Dr. Imelda Quarrington at noon",
            [("person", "Imelda Quarrington", False)],
        ),
        (
            "they live at 42 Wallaby Street in town",
            [("address", "42 Wallaby Street", False)],
        ),
        (
            "seen 192.0.2.173 4111111111111111 here",
            [("ip", "192.0.2.173", True), ("card", "4111111111111111", False)],
        ),
        ("Licensed under the Apache License, Version 2.0.", []),
        (
            "On 2024-03-01 at 12:30 some 1,250 people paid $19.99, up 12% since 1999.",
            [],
        ),
        ("serial 4111111111111112 fails its check", []),
    ],
)
def test_detects_span_boundaries_and_entity_types(tagger, text, found):
    assert [
        (kind, text[start:end], is_rule_based)
        for kind, start, end, is_rule_based in pii.find_spans(text, tagger)
    ] == found


def test_held_out_precision_and_recall(tagger):
    true_positives = num_predicted = num_expected = 0
    for text, spans in generate_synthetic_examples(
        generate_text(777, 3000).split(), 600, seed=1
    ):
        predicted = set(pii.predict_spans(text, tagger))
        true_positives = true_positives + len(predicted & set(spans))
        num_predicted = num_predicted + len(predicted)
        num_expected = num_expected + len(spans)
    assert (
        true_positives / num_predicted > 0.95 and true_positives / num_expected > 0.95
    )


def test_detects_all_entities_in_text_spanning_multiple_lattices(tagger):
    text = "or call (212) 555-0188 " * 700
    assert [text[start:end] for _, start, end in pii.predict_spans(text, tagger)] == [
        "(212) 555-0188"
    ] * 700


@pytest.mark.parametrize(
    "text",
    ["a" * 300_000 + "1", "7" * 300_000, "+1" + " " * 300_000],
    ids=["word", "number", "gap"],
)
def test_long_character_runs_take_linear_time(tagger, text):
    start_time = time.process_time()
    assert not [span for span in pii.find_spans(text, tagger) if span[3]]
    assert time.process_time() - start_time < 5


def test_detection_and_masking_preserve_rows_and_columns(spark, tagger):
    long_text = generate_text(1, 60_000)
    rows = [
        (1, f"{long_text} a@example.org"),
        (2, "x +1 202.55.50.199 y"),
        (2, "x +1 202.55.50.199 y"),
        *make_edge_case_rows(),
    ]
    docs_df = with_conflicting_columns(make_df(spark, rows))
    spans = to_multiset(
        (row.doc_id, *span[:3])
        for row in pii.detect_pii(docs_df, tagger).collect()
        for span in row.spans
    )
    email_span = (1, "email", len(long_text) + 1, len(long_text) + 14)
    assert spans == to_multiset(
        [email_span, *[(2, "phone", 2, 18), (2, "ip", 5, 18)] * 2]
    )

    masked_df = pii.mask_pii(docs_df, tagger)
    expected = [
        (1, f"{long_text} [EMAIL]"),
        (2, "x [PHONE] y"),
        (2, "x [PHONE] y"),
        *make_edge_case_rows(),
    ]
    assert to_multiset(masked_df) == to_multiset(
        (*row, *["mine"] * len(CONFLICTING_COLUMN_NAMES)) for row in expected
    )


def test_empty_input_fits_a_model_and_returns_no_rows(spark):
    empty_df = make_df(spark, [])
    assert not pii.detect_pii(empty_df, pii.fit_tagger(empty_df, planted=50)).collect()
