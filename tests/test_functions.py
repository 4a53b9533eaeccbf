from __future__ import annotations

import json
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from docketmill.functions import dates, json_shapes, mercator, numbers, text
from docketmill.functions.strict_json import json_integer, with_json_object
from tests.helpers import day, listed, table


def assert_rule_results(column_fn, expected: dict) -> None:
    results = listed(
        table(zip(expected), value="string").select(
            column_fn(F.col("value")).alias("result")
        )
    )
    assert dict(zip(expected, results)) == expected


def test_subject_code_parses_first_three_digits_without_trimming():
    assert_rule_results(
        text.subject_code,
        {
            "440 Rights": 440,
            "4401 x": 440,
            "044": 44,
            " 440": None,
            "44": None,
            "٤٤٠": None,
            "": None,
            None: None,
        },
    )


def test_only_null_subject_defaults_to_unknown():
    assert_rule_results(text.subject_or_unknown, {None: "Unknown", "": "", "x": "x"})


def test_court_slug_matches_only_at_end_of_url():
    assert_rule_results(
        text.court_slug,
        {
            "https://x.test/courts/dcd/": "dcd",
            "https://x.test/courts/DCD": "DCD",
            "/courts/courts/dcd/": "dcd",
            "dcd": None,
            "/courts//": None,
            "/courts/dcd/?format=json": None,
            "/courts/dcd/\n": None,
        },
    )


def test_clean_subject_title_strips_code_and_applies_title_case():
    assert_rule_results(
        text.clean_subject_title,
        {
            "835 - patent–new drug (anda)": "Patent New Drug (Anda)",
            "835·ÉTAT/d'été": "État/D'Été",
            "835": "",
            "83 a": "83 A",
        },
    )


def test_prefix_chapter_title_requires_two_digits_and_second_word():
    assert_rule_results(
        text.prefix_chapter_title,
        {
            "365 Personal injury": "36x Personal",
            "36  a": "36x ",
            "365": None,
            "Unknown x": None,
        },
    )


def test_party_key_normalises_only_case_and_ascii_whitespace():
    assert_rule_results(
        text.party_key,
        {" Zörn\t\n INC. ": "zörn inc.", "a\u00a0b": "a\u00a0b", " \t": None},
    )


def test_plain_spelling_ignores_accents_punctuation_and_et_al():
    assert_rule_results(
        text.plain_spelling,
        {"Zörn-Ødal, Inc. et al.": "zorn odal inc", "O'Hare": "ohare", "...": None},
    )


def test_iso_day_accepts_only_valid_iso_dates():
    invalid_dates = [
        "2015-02-29",
        "2015-3-2",
        "2015",
        " 2015-03-02",
        "2015-03-02T00:00",
        "2015-03-02\n",
        "0000-01-01",
        "",
    ]
    assert_rule_results(
        dates.iso_day, {"2016-02-29": "2016-02-29"} | dict.fromkeys(invalid_dates)
    )


@pytest.mark.parametrize(
    ("period", "first", "last", "expected"),
    [
        (
            "Daily",
            "2016-02-28",
            "2016-03-01",
            ["2016-02-28", "2016-02-29", "2016-03-01"],
        ),
        ("Weekly", "2015-01-04", "2015-01-05", ["2014-12-29", "2015-01-05"]),
        (
            "Monthly",
            "2015-12-31",
            "2016-02-01",
            ["2015-12-01", "2016-01-01", "2016-02-01"],
        ),
        ("Yearly", "2015-12-31", "2016-01-01", ["2015-01-01", "2016-01-01"]),
        ("Daily", "2015-01-02", "2015-01-01", []),
    ],
)
def test_period_sequence_returns_start_dates(spark, period, first, last, expected):
    period_starts = dates.period_sequence(F.lit(day(first)), F.lit(day(last)), period)
    assert listed(spark.range(1).select(F.explode(period_starts))) == expected


def test_divide_half_even_matches_exact_rounding():
    pairs = [
        (numerator, denominator)
        for numerator in range(25)
        for denominator in (1, 2, 3, 4, 10)
    ] + [(2**60 + 1, 2), (2**60 + 3, 2)]
    rounded_df = table(pairs, a="bigint", b="bigint").select(
        numbers.divide_half_even(F.col("a"), F.col("b"))
    )
    assert listed(rounded_df) == [round(Fraction(*pair)) for pair in pairs]


def test_formats_percentages_and_thousands_separators():
    shares_df = table(
        [(3, 8), (1, 2000), (3, 2000), (1234567, 1234567), (0, 0)],
        part="bigint",
        whole="bigint",
    )
    formatted_df = shares_df.select(
        numbers.format_percent(F.col("part"), F.col("whole")),
        numbers.format_thousands(F.col("whole")),
    )
    assert listed(formatted_df) == [
        ("37.5%", "8"),
        ("0.0%", "2,000"),
        ("0.2%", "2,000"),
        ("100.0%", "1,234,567"),
        (None, "0"),
    ]


@pytest.mark.parametrize(
    ("degrees", "metres"),
    [
        ([-77.0, 39.0], [-8571600.791, 4721671.573]),
        ([180.0, -89.9999], [20037508.343, -88985946.578]),
    ],
)
def test_mercator_round_trip(spark, degrees, metres):
    projected = mercator.to_metres(F.lit(degrees))
    actual_metres, actual_degrees = (
        spark.range(1).select(projected, mercator.to_degrees(projected)).first()
    )
    assert actual_metres == pytest.approx(metres, abs=0.01)
    assert actual_degrees == pytest.approx(degrees, abs=1e-9)


def parse_in_spark(lines: list[str]) -> list:
    parsed_df = with_json_object(
        table(zip(lines), line="string"),
        "doc",
        F.col("line"),
        "id: variant, name: string",
    )
    return listed(
        parsed_df.select(
            F.col("doc").isNotNull(), json_integer(F.col("doc.id")), "doc.name"
        )
    )


def parse_in_python(line: str) -> tuple:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        value = None
    if not isinstance(value, dict):
        return False, None, None
    has_valid_id = type(value.get("id")) is int and -(2**63) <= value["id"] < 2**63
    return True, value["id"] if has_valid_id else None, value.get("name")


def test_json_parsing_is_strict():
    # These inputs include intentionally malformed JSON.
    lines = [
        '{"id": 1, "name": "a"}',
        ' {"id":1}\r\n',
        "{}",
        '{"ID": 1}',
        '{"\\u0069d": 2}',
        '{"id": 1, "id": 2}',
        '{"name": "a", "name": null}',
        '{"id": "1"}',
        '{"id": 1.0}',
        '{"id": 1e2}',
        '{"id": true}',
        '{"id": -0}',
        '{"id": 9223372036854775807}',
        '{"id": 9223372036854775808}',
        '{"id": 01}',
        '{"id": NaN}',
        "{'id': 1}",
        "{id: 1}",
        '{"id": 1,}',
        '{"id": 1',
        '{"id": 1} x',
        '{"id": 1}{"id": 2}',
        '{"id": 1},{"id": 2}',
        '{"id": 1}]',
        '{"id": 1}]}',
        '{"id": 1}],"a":[',
        '[{"id": 1}]',
        "null",
        '"{}"',
        "7",
        "",
        '{"id": 1 /* one */}',
        '{"name": "a\tb"}',
        '{"other": "\\x"}',
        '{"other": [1,]}',
        '\ufeff{"id": 1}',
        '{"id": 1, "fault": "x", "reached_end": false}',
    ]
    assert dict(zip(lines, parse_in_spark(lines))) == {
        line: parse_in_python(line) for line in lines
    }


def test_duplicate_key_uses_last_value_even_if_unparseable():
    line = '{"id": 1, "id": {"a": 1, "a": 2}}'
    assert parse_in_spark([line]) == [parse_in_python(line)]


def test_fuzzed_json_validation_matches_python_parser():
    # Fuzz a synthetic record by deleting or replacing random substrings.
    valid_json = '{"id": 123, "tags": ["a", {"b": [1.5e3, null]}], "name": "x \\"y\\" \\u00e9", "ok": true}'
    rng = random.Random(1)
    spans = [sorted(rng.sample(range(len(valid_json) + 1), 2)) for _ in range(3000)]
    lines = [
        valid_json[:start] + rng.choice(["", "", *'{}[],:"\\ ']) + valid_json[end:]
        for start, end in spans
    ]
    leaf_types_df = table(zip(lines), line="string").select(
        json_shapes.json_leaf_types(json_shapes.json_skeleton(F.col("line")))
    )
    has_leaves = [parse_in_python(line)[0] and bool(json.loads(line)) for line in lines]
    assert list(map(bool, listed(leaf_types_df))) == has_leaves
    spark_results = [result[:2] for result in parse_in_spark(lines)]
    assert dict(zip(lines, spark_results)) == {
        line: parse_in_python(line)[:2] for line in lines
    }
