"""Tests for secret detection against reference regexes and for incremental scans using the ledger.

All credentials are synthetic test data.
"""

import random
import re
from dataclasses import replace

import pytest
from pyspark.sql.functions import length, raise_error

from entrymill.llm.secret_ledger import GENERIC_RULES, SecretLedger, rule_id
from entrymill.llm.spans import SpanRule
from tests.helpers import make_df, read_files
from tests.llm.corpora import documents, collect_sorted_by_id, sha256

SECRET_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def plain_spans(text):
    matches = [
        *(
            ("assign", m)
            for m in re.finditer(SECRET_ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 6
        ),
        *(("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20),
        *(("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24),
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def make_history_df(spark, rows):
    return make_df(spark, "path string, commit int, text string", rows)


def test_spans_match_reference_regexes(spark, tmp_path, any_join_plan):
    fragments = [
        "Token",
        "API_key",
        "ſecret",
        "passwd=",
        "AKIA",
        "B2" * 4,
        "0a1b" * 3,
        *":= '\"x😀\n",
    ]
    rng = random.Random(8)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]
    rows = collect_sorted_by_id(
        SecretLedger(spark, tmp_path).scan(documents(spark, texts))
    )
    assert [list(map(tuple, row.spans)) for row in rows] == list(
        map(plain_spans, texts)
    )
    assert [row.blob for row in rows] == list(map(sha256, texts))


def test_known_credential_formats_are_detected_but_not_persisted(spark, tmp_path):
    secrets = {
        "private_key": "-----BEGIN EC PRIVATE KEY-----\nTUFERSBVUA==\n-----END EC PRIVATE KEY-----",
        "github_token": "ghp_" + "Zz" * 18,
        "slack_token": "xoxb-" + "Zz" * 9,
        "jwt": ".".join(["eyJ" + "Zz" * 5] * 3),
        "url_login": "nobody:nothing",
    }
    texts = [f"é x://{secret}@host" for secret in secrets.values()]
    rows = collect_sorted_by_id(
        SecretLedger(spark, tmp_path).scan(documents(spark, texts))
    )
    detected = {
        s.kind: text[s.start : s.end]
        for text, row in zip(texts, rows)
        for s in row.spans
    }
    assert detected == secrets
    assert "ZzZz" not in str(read_files(tmp_path))


def test_incremental_scan_only_processes_new_blob_rule_pairs(spark, tmp_path):
    def scan(rows, rules):
        existing_paths = set(tmp_path.iterdir())
        result_df = SecretLedger(spark, tmp_path, rules).scan(
            make_history_df(spark, rows), ["path", "commit"]
        )
        new_entries = [
            row
            for new_path in set(tmp_path.iterdir()) - existing_paths
            for row in read_files(new_path)
        ]
        scanned_pairs = sorted(
            (row["blob"].hex(), rule) for row in new_entries for rule in row["rules"]
        )
        return {
            row[:2]: [span.kind for span in row.spans] for row in result_df.collect()
        }, scanned_pairs

    def blob_rule_pairs(texts, rules):
        return sorted((sha256(text), rule_id(rule)) for text in texts for rule in rules)

    secret_text = "token = abcdefg"
    clean_text = "nothing"
    pin_text = "PIN 1234"
    versions = [("a", 1, secret_text), ("copy", 1, secret_text), ("a", 2, clean_text)]
    assert scan(versions, GENERIC_RULES)[1] == blob_rule_pairs(
        [secret_text, clean_text], GENERIC_RULES
    )
    assert scan(versions, GENERIC_RULES)[1] == []

    versions += [("a", 3, secret_text), ("b", 3, pin_text)]
    findings, scanned_pairs = scan(versions, GENERIC_RULES)
    assert scanned_pairs == blob_rule_pairs([pin_text], GENERIC_RULES)
    assert [key for key in sorted(findings) if findings[key]] == [
        ("a", 1),
        ("a", 3),
        ("copy", 1),
    ]

    pin_rule = SpanRule("pin", "PIN [0-9]+")
    findings, scanned_pairs = scan(versions, [*GENERIC_RULES, pin_rule])
    assert scanned_pairs == blob_rule_pairs(
        [secret_text, clean_text, pin_text], [pin_rule]
    )
    assert (findings["b", 3], findings["a", 3]) == (["pin"], ["assign"])

    stricter_rule = replace(
        pin_rule, accepts=lambda value: length(value) > 9, version=2
    )
    findings, scanned_pairs = scan(versions, [stricter_rule])
    assert scanned_pairs == blob_rule_pairs(
        [secret_text, clean_text, pin_text], [stricter_rule]
    )
    assert not any(findings.values())


def test_failed_scan_leaves_no_files_in_ledger(spark, tmp_path):
    failing_rule = SpanRule(
        "broken", "x", accepts=lambda value: raise_error("lost").cast("boolean")
    )
    with pytest.raises(Exception, match="lost"):
        SecretLedger(spark, tmp_path, [failing_rule]).scan(documents(spark, ["a", "x"]))
    assert not list(tmp_path.iterdir())
