"""Tests for PII detection against reference regexes and disclosure scores against direct counts.

All names, addresses and numbers are synthetic test data.
"""

import math
import random
import re

import pytest

from entrymill.llm.sanitize import SanitizationPolicy, find_disclosing_terms, sanitize
from tests.helpers import get_executed_plan
from tests.llm.corpora import documents, collect_sorted_by_id, generate_text

CARD_NUMBER = "4111 1111-1111 1111"


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = [
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(value)))
    ]
    return 14 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_spans_match_reference_regexes(spark):
    fragments = [
        CARD_NUMBER,
        "a@b.c",
        "_d",
        "+1 (555) 010-0199",
        "10.0.0.1",
        "256",
        "007",
        *"1. -+@é😀\n٣",
    ]
    rng = random.Random(3)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)]
    result_df = sanitize(documents(spark, texts), SanitizationPolicy(min_support=10**6))
    assert not re.search("Python|Arrow", get_executed_plan(result_df))
    actual_spans = [
        [span[:3] for span in row.spans] for row in collect_sorted_by_id(result_df)
    ]
    assert actual_spans == list(map(plain_spans, texts))


def test_long_runs_and_many_matches_do_not_overflow_or_hang(spark):
    cases = {
        "1 " * 100_000: "1 " * 100_000,
        "a" * 300_000 + " @": "a" * 300_000 + " @",
        "x@" + "a." * 50_000 + "b": "[EMAIL]",
        "é a@b.org " * 20_000: "é [EMAIL] " * 20_000,
        f"\ufeff😀{CARD_NUMBER}\ufeff, 10.0.0.1@b.org.": "\ufeff😀[CARD]\ufeff, [EMAIL].",
    }
    rows = collect_sorted_by_id(sanitize(documents(spark, cases)))
    assert [row.sanitized for row in rows] == list(cases.values())


def test_disclosing_terms_are_generalized_or_redacted(spark, any_join_plan):
    signature = "the Quimby of Zanzibar kim@example.org"
    texts = [
        *(
            f"{generate_text(n, 3)} {signature} {generate_text(-n, 2)}"
            for n in range(1, 9)
        ),
        "Only QUIMBY, without an address.",
        *(f"the quietest {generate_text(n)}" for n in range(100, 300)),
        *["Copied Wren lee@example.org"] * 20,
        "Once Xaver max@example.org",
    ]
    docs_df = documents(spark, texts)
    information_content = math.log(len(texts) / 8)
    assert {term: rest for term, *rest in find_disclosing_terms(docs_df).collect()} == {
        "quimby": [pytest.approx(1 + math.log(8 / 9) / information_content), "qui*"],
        "zanzibar": [pytest.approx(1.0), "[REMOVED]"],
        "of": [pytest.approx(1.0), "o*"],
    }

    rows = collect_sorted_by_id(sanitize(docs_df))
    assert (
        rows[0].sanitized
        == f"{generate_text(1, 3)} the qui* o* [REMOVED] [EMAIL] {generate_text(-1, 2)}"
    )
    assert list(map(tuple, rows[8].spans)) == [("term", 5, 11, "qui*")]
    assert [row.sanitized for row in rows[9:209]] == texts[9:209]
    assert [row.sanitized for row in rows[-2:]] == [
        "Copied Wren [EMAIL]",
        "Once Xaver [EMAIL]",
    ]


@pytest.mark.parametrize(
    "block",
    ["Quimby {filler} kim@example.org", "{filler} Quimby kim@example.org {filler}"],
    ids=["far from the address", "in a long signature"],
)
def test_disclosure_score_is_independent_of_term_position(spark, block):
    filler = "with kind regards " * 6
    texts = [f"{generate_text(n, 3)} {block.format(filler=filler)}" for n in range(5)]
    texts += [f"{generate_text(n, 3)} {filler}" for n in range(100, 160)]
    rows = find_disclosing_terms(documents(spark, texts)).collect()
    assert {row.term: row.disclosure for row in rows} == {"quimby": pytest.approx(1.0)}
