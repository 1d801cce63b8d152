"""Tests for license detection on built-in templates, edited license texts and near misses."""

import pytest

from entrymill.llm.license_texts import TEMPLATES, LicenseTemplate
from entrymill.llm.licenses import scan_licenses
from tests.helpers import get_executed_plan
from tests.llm.corpora import (
    documents,
    replace_random_words,
    collect_sorted_by_id,
    generate_text,
)

MIT_TEXT = TEMPLATES[0].text
MIT_NOTICE = "Released under the MIT License."


def test_detects_each_template_with_correct_license_and_offsets(spark):
    texts = [
        f"😀 {generate_text(n)}\n{template.text.upper()}\n{generate_text(-n)}"
        for n, template in enumerate(TEMPLATES)
    ]
    result_df = scan_licenses(documents(spark, texts))
    for template, text, row in zip(
        TEMPLATES, texts, collect_sorted_by_id(result_df), strict=True
    ):
        (match,) = row.matches
        assert (match.license, match.coverage) == (template.license, 1.0)
        assert row.category == template.category
        assert text[match.start : match.end] == template.text.upper().rstrip(".")


def test_handles_edited_repeated_and_near_miss_license_texts(spark):
    comment_header = "\n".join(
        f" * {line}" for line in replace_random_words(MIT_TEXT, 1, 8).splitlines()
    )
    cases = {
        comment_header: ["MIT"],
        replace_random_words(MIT_TEXT, 1, 35): [],
        " ".join(sorted(MIT_TEXT.split())): [],
        "Licensed under the MIT license": ["MIT"],
        "Released under the BSD License.": [],
        "licensed under the GNU General Public License, version 7": [],
        "all of our rights are reserved": [],
        f"{MIT_NOTICE} " * 3: ["MIT"] * 3,
        f"{MIT_NOTICE} {generate_text(1, 90_000)} All rights reserved.": [
            "MIT",
            "All-Rights-Reserved",
        ],
        "Released under": [],
        "the MIT License": [],
    }
    rows = collect_sorted_by_id(scan_licenses(documents(spark, cases, partitions=1)))
    assert [[match.license for match in row.matches] for row in rows] == list(
        cases.values()
    )
    assert 0.8 < rows[0].matches[0].coverage < 0.95
    assert (rows[1].category, rows[8].category) == (None, "restricted")


def test_scans_custom_templates_without_shuffle(spark):
    docs_df = spark.range(1).selectExpr(
        "id AS doc_id", "'For internal use only!' AS text"
    )
    result_df = scan_licenses(
        docs_df, [LicenseTemplate("Internal", "restricted", "for internal use only")]
    )
    assert "Exchange" not in get_executed_plan(result_df)
    assert tuple(result_df.first().matches[0]) == ("Internal", "restricted", 1.0, 0, 21)
    with pytest.raises(ValueError, match="key words"):
        scan_licenses(
            docs_df,
            [LicenseTemplate("Internal", "restricted", "internal use", key="secret")],
        )
