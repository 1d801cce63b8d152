"""Test per-site boilerplate removal against brute-force line counts. All URLs are fictitious."""

import random
import re
from collections import Counter

from pyspark.sql.functions import col

from entrymill.llm.boilerplate import drop_site_boilerplate, extract_text, extract_host
from tests.helpers import make_df, get_executed_plan
from tests.llm.corpora import collect_sorted_by_id


def pages(spark, rows, content_col="text"):
    rows_with_ids = [(page_id, *row) for page_id, row in enumerate(rows)]
    return make_df(
        spark, f"page_id bigint, url string, {content_col} string", rows_with_ids
    )


def test_dropped_lines_match_brute_force(spark, any_join_plan):
    rng = random.Random(7)

    def generate_line():
        return rng.choice(["", " ", "\t"]) + rng.choice(
            ["", f"é {int(rng.expovariate(0.1))}"]
        )

    hosts = rng.choices(["hot", "b", "c", "tiny"], [30, 10, 5, 0.3], k=400)
    lines_by_page = [
        [generate_line() for _ in range(rng.randrange(1, 14))] for _ in hosts
    ]
    pages_per_host = Counter(hosts)
    line_counts = Counter(
        (host, x)
        for host, lines in zip(hosts, lines_by_page)
        for x in {y.strip() for y in lines}
    )
    boilerplate = {
        key
        for key, n in line_counts.items()
        if key[1] and n >= 3 and n / pages_per_host[key[0]] > 0.1
    }

    rows = [
        (f"https://{host}/{i}", "\n".join(lines_by_page[i]))
        for i, host in enumerate(hosts)
    ]
    result_df = drop_site_boilerplate(pages(spark, rows))
    assert not re.search("Python|Arrow", get_executed_plan(result_df))
    for host, lines, row in zip(
        hosts, lines_by_page, collect_sorted_by_id(result_df), strict=True
    ):
        expected_lines = [x for x in lines if (host, x.strip()) not in boilerplate]
        assert row[1:] == (
            host,
            len(lines),
            len(lines) - len(expected_lines),
            "\n".join(expected_lines),
        )


def test_counts_lines_per_site_and_keeps_lines_at_threshold(spark):
    rows = [
        *[("//a.example", "Menu\nbody")] * 3,
        *[("//a.example", "Menu")] * 3,
        ("//b.example", "Menu\nMenu\nMenu"),
        *[(None, "Menu"), ("no host", "Menu")] * 3,
        ("//b.example", None),
    ]
    result = collect_sorted_by_id(
        drop_site_boilerplate(pages(spark, rows), max_ratio=0.5)
    )
    expected = ["body"] * 3 + [""] * 3 + ["Menu\nMenu\nMenu"] + ["Menu"] * 6 + [""]
    assert [row.text for row in result] == expected


def test_extracts_host_from_url(spark):
    expected_hosts = {
        "HTTPS://User:pw@WWW.Example.org:8080/a@b?c#d": "www.example.org",
        " http://[::1]:80": "[::1]",
        "//example.org?q": "example.org",
        "file:///notes": None,
        "example.org/page": None,
    }
    result_df = pages(spark, [(url, "") for url in expected_hosts]).select(
        "url", extract_host(col("url"))
    )
    assert dict(result_df.collect()) == expected_hosts


def test_extracts_visible_text_with_one_line_per_block(spark):
    cases = {
        '<!DOCTYPE html><title>T</title><SCRIPT>a="</p>"</SCRIPT><p>x <b>y</b><br/>z': "T\nx y\nz",
        "<style>p{}</style><!-- <p>ad --><li> 1 < 2 &amp;lt; &lt;b&gt;&nbsp;": "1 < 2 &lt; <b>",
        "cut<script>never closed": "cut",
        "<a " * 100_000: ("<a " * 100_000).strip(),
        None: None,
    }
    rows = collect_sorted_by_id(
        extract_text(pages(spark, [("", html) for html in cases], "html"))
    )
    assert [row.text for row in rows] == list(cases.values())
