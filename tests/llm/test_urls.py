from __future__ import annotations

import duckdb
import pytest
from hypothesis import given
from hypothesis import strategies as st

from docketmill.llm import queries
from docketmill.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    filter_allowed_urls,
    build_trie,
    classify_urls,
    longest_match,
)
from tests.helpers import assert_rows, get_physical_plan, table

host_strategy = st.lists(st.sampled_from(["a", "b", "ab"]), min_size=1, max_size=3).map(
    ".".join
)
path_strategy = st.lists(st.sampled_from(["x/", "y/", "/"]), max_size=3).map(
    lambda segments: "/" + "".join(segments)
)


@given(
    st.lists(
        st.builds(
            UrlRule, st.sampled_from([ALLOW, BLOCK]), host_strategy, path_strategy
        )
    ),
    host_strategy,
    path_strategy,
)
def test_trie_lookup_matches_brute_force_search(rules, host, path):
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    best_rule = max(
        matching_rules,
        key=lambda rule: (len(rule.host), len(rule.path), rule.verdict),
        default=None,
    )
    assert longest_match(build_trie(rules), host, path) == (
        best_rule and (best_rule.host + best_rule.path, best_rule.verdict)
    )


def test_classify_urls_handles_edge_cases():
    expected = [
        (
            "https://WWW.Example.com/en/a?b=/",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            ALLOW,
        ),
        (
            "http://m.example.com/en/#top",
            "m.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        (
            "http://m.example.com/en/#top",
            "m.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", ALLOW),
        ("http://example.com/en", "example.com", "/en", "com/", ALLOW),
        ("http://example.com?next=http://a.net/es/", "example.com", "", None, ALLOW),
        ("://É.net/fr/\n", "É.net", "/fr/\n", "net/fr/", BLOCK),
        ("a.net/es/", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    urls_df = table(
        [(url, "old") for url, *_ in expected], url="string", verdict="string"
    )
    classified_df = classify_urls(urls_df, queries.URL_RULES)
    assert_rows(classified_df, "url host path rule verdict", *expected)
    assert (
        "Exchange" not in get_physical_plan(classified_df)
        and classify_urls(urls_df.limit(0), []).isEmpty()
    )


def test_ignore_port_prevents_block_rule_bypass():
    urls_df = table(
        zip(
            [
                "http://me@a.net.:80/en/x",
                "http://a.net/entry",
                "http://a.net/" + "/" * 10**6,
            ]
        ),
        url="string",
    )
    rules = [UrlRule(BLOCK, "A.net", "/en")]
    assert (
        filter_allowed_urls(urls_df, rules).count(),
        filter_allowed_urls(urls_df, rules, ignore_port=True).count(),
    ) == (3, 2)


def test_build_trie_rejects_invalid_and_oversized_rule_lists():
    with pytest.raises(ValueError, match="must say"):
        build_trie([UrlRule("deny", "net")])
    with pytest.raises(ValueError, match="too many"):
        build_trie(queries.URL_RULES, max_nodes=5)


def test_url_verdicts_match_reference_sql(spark, data_root):
    with duckdb.connect() as connection:
        connection.read_parquet(str(data_root / "sf0.1" / "pages.parquet")).create_view(
            "pages"
        )
        expected = connection.sql(queries.URL_VERDICTS_SQL).fetchall()
    assert_rows(queries.url_verdicts(spark, str(data_root / "sf0.1")), "*", *expected)
