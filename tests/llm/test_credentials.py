"""Tests for credential detection and redaction. All keys, passwords and addresses are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

from docketmill.llm import queries
from docketmill.llm.credentials import (
    DETECTORS,
    collect_credential_spans,
    find_credentials,
    redact_credentials,
)
from tests.helpers import assert_rows, listed, get_physical_plan
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    read_table_rows,
    with_conflicting_columns,
)

ACCESS = "AKIA" + "TEST" * 4
HEX = "0123456789abcdef"
OPAQUE = "Zx9" * 13
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
STRONG_RULES = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 12),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile("[0-9a-f]+"), 0, 16),
]


def reference_scan(text: str) -> tuple:
    spans = sorted(
        (match.start(), rule_index, match.end(), kind)
        for rule_index, (kind, pattern, group, min_length) in enumerate(STRONG_RULES)
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
    return (
        *(sum(span[1] == rule_index for span in spans) for rule_index in range(3)),
        hashlib.sha256(serialized.encode()).hexdigest(),
    )


def test_strong_spans_match_regex_reference(spark, data_root, tmp_path):
    rng = random.Random(0)
    fragments = [
        "ToKen",
        "secret",
        "api_key",
        "ſecret",
        "=",
        " : ",
        '"',
        " ",
        "\n\n",
        "😀",
        "é",
    ]
    fragments += ["AKIA", "ABCDEFG", "abcdef12"]
    rows = [(100 + n, "".join(rng.choices(fragments, k=60)), None) for n in range(1500)]
    rows += [
        (5000 + doc["doc_id"], doc["text"], None)
        for doc in read_table_rows(data_root / "sf0.01", "documents")
    ]
    rows += [
        *EDGE_CASE_ROWS,
        *[(8, f"token={HEX}", None)] * 2,
        (8, ACCESS, None),
        (None, f"é {HEX}" * 20_000, None),
    ]
    documents(*rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.secret_scan(spark, str(tmp_path))
    expected = [(doc_id, *reference_scan(text or "")) for doc_id, text, _ in rows]
    assert_rows(result_df, "doc_id n_assign n_access n_hex base_sha256", *expected)
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    documents((1, f'😀 Token = "{HEX}"'), (2, f"secret={ACCESS}")).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected_spans = ["assign:2:27,hex:11:27", "assign:0:27,access:7:27"]
    expected_rows = [
        (spans, hashlib.sha256(spans.encode()).hexdigest()) for spans in expected_spans
    ]
    assert_rows(
        queries.secret_scan(spark, str(tmp_path)), "spans base_sha256", *expected_rows
    )


def test_weak_matches_require_nearby_complementary_match():
    expected = {
        "password: tulip7": [],
        "user=ana host=db.test": [],
        f"{OPAQUE} pwd=tulip7": [],
        "user=ana\npassword: tulip7": [
            ("user", "ana", ["secret"]),
            ("password", "tulip7", ["identifier"]),
        ],
        "user=ana\n \npassword: tulip7": [],
        "[a]\nuser=ana\n[b]\npassword: tulip7": [],
        f"{ACCESS}{' ' * 200}{OPAQUE}": [
            ("access", ACCESS, ["secret"]),
            ("opaque", OPAQUE, ["identifier"]),
        ],
        f"{ACCESS}{' ' * 201}{OPAQUE}": [("access", ACCESS, [])],
        "😀 db://ana:pw@db.test": [
            ("url", "db://ana:pw@db.test", ["secret"]),
            ("url_password", "pw", ["endpoint"]),
        ],
        f"10.0.0.1:5432 {HEX}": [
            ("address", "10.0.0.1:5432", ["secret"]),
            ("hex", HEX, ["endpoint"]),
        ],
    }
    texts = list(expected)
    actual = {text: [] for text in expected}
    for span in (
        find_credentials(documents(*enumerate(texts))).orderBy("start").collect()
    ):
        actual[texts[span.doc_id]].append(
            (span.kind, texts[span.doc_id][span.start : span.end], span.partners)
        )
    assert actual == expected


def test_redaction_changes_only_credential_spans():
    redacted_by_text = {
        f'é token = "{HEX}x" and {HEX}': 'é token = "#" and #',
        f"{ACCESS}{HEX} 😀": "# 😀",
        f"{HEX}, see http://a.test or db://ana:pw@db.test": "#, see http://a.test or db://ana:#@db.test",
        f"{'😀' * 1023} {HEX}\n" * 300: f"{'😀' * 1023} #\n" * 300,
    }
    docs_df = with_conflicting_columns(
        documents(*EDGE_CASE_ROWS, *((9, text, None) for text in redacted_by_text))
    )
    redacted_df = redact_credentials(docs_df, "#")
    assert redacted_df.dtypes == docs_df.dtypes
    expected_df = documents(
        *EDGE_CASE_ROWS, *((9, text, None) for text in redacted_by_text.values())
    )
    assert_rows(
        redacted_df,
        "doc_id text source n_chars",
        *listed(expected_df, "doc_id text source n_chars"),
    )


def test_empty_corpus_has_no_spans():
    assert collect_credential_spans(documents()).isEmpty()


def reference_links(text: str, max_distance: int) -> list[tuple]:
    """Return ``(kind, start, end, partners)`` tuples by comparing all pairs of candidate spans."""
    candidates = [
        (detector, *match.span(1))
        for detector in DETECTORS
        for match in re.finditer(detector.pattern, text, re.ASCII)
        if re.search(detector.valid, match[1])
    ]
    scope_boundaries = [
        start for detector, start, _ in candidates if detector.kind == "scope"
    ]
    scoped_spans = [
        (*span, sum(boundary <= span[1] for boundary in scope_boundaries))
        for span in candidates
        if span[0].kind != "scope"
    ]
    findings = []
    for detector, start, end, scope in scoped_spans:
        neighbors = [
            other
            for other, other_start, other_end, other_scope in scoped_spans
            if other_scope == scope
            and max(other_start - end, start - other_end) <= max_distance
        ]
        partners = sorted(
            {
                other.role
                for other in neighbors
                if (other.role == "secret") != (detector.role == "secret")
            }
        )
        findings += (
            [(detector.kind, start, end, partners)]
            if partners or detector.strong
            else []
        )
    return findings


def test_links_match_brute_force_reference():
    rng = random.Random(1)
    fragments = [
        ACCESS,
        HEX,
        OPAQUE,
        "user=ana",
        "pwd=tulip7",
        "host=db.test",
        "db://a:pw@b.test",
        "10.0.0.1:54",
        "\n\n",
    ]
    texts = [
        " ".join(rng.choices([*fragments, *["and so on"] * 14], k=25))
        for _ in range(300)
    ]
    actual = listed(
        find_credentials(documents(*enumerate(texts)), reach=21),
        "doc_id kind start end partners",
    )
    assert sorted(actual) == sorted(
        (n, *span) for n, text in enumerate(texts) for span in reference_links(text, 21)
    )
