from __future__ import annotations

from pyspark.sql import functions as F

from docketmill.jobs.transform import get_malformed_quarantine, transform
from docketmill.operators.normalize import flatten_dockets
from docketmill.sources.tidy import read_tidy
from tests.helpers import assert_rows, make_docket, listed, settings, table, write_lines


def make_pulled_lines_df(*rows):
    return table(
        rows, file_name="string", pull_id="bigint", line_no="bigint", line="string"
    )


def test_transform_normalizes_and_quarantines(spark, raw, tidy):
    docket = make_docket(1, date_filed="2015-02-30", nature_of_suit="440 Civil Rights")
    # The third line is intentionally truncated.
    write_lines(
        raw / "dockets_a.jsonl",
        docket,
        docket | {"case_name": "unused"},
        '{"id": 2',
        " ",
        {},
        "[1]",
    )
    write_lines(raw / "dockets_b.jsonl", docket)
    write_lines(raw / "dockets_empty.jsonl")
    write_lines(raw / "notes.jsonl", make_docket(9))
    assert_rows(
        transform(spark, str(raw), str(tidy)),
        "file_name case_id court_slug filing_date nature_of_suit nature_of_suit_numeric",
        ("dockets_a.jsonl", 1, "dcd", "2015-02-30", "440 Civil Rights", 440),
        ("dockets_a.jsonl", None, None, None, "Unknown", None),
        ("dockets_b.jsonl", 1, "dcd", "2015-02-30", "440 Civil Rights", 440),
    )
    quarantined_df = get_malformed_quarantine(spark, str(tidy)).read()
    assert_rows(
        quarantined_df.select(
            "file_name", F.get_json_object("record", "$.malformed_line")
        ),
        "*",
        ("dockets_a.jsonl", '{"id": 2'),
        ("dockets_a.jsonl", "[1]"),
    )


def test_rerun_overwrites_tidy_layer(spark, raw, tidy):
    assert transform(spark, str(raw), str(tidy)).count() == 0
    for case_id in (1, 2):
        write_lines(raw / "dockets_a.jsonl", make_docket(case_id))
        transform(spark, str(raw), str(tidy))
    assert_rows(read_tidy(spark, str(tidy)), "case_id", 2)


def test_flatten_keeps_last_duplicate_key_and_nulls_type_mismatches():
    lines = [
        '{"tags": 5, "tags": ["a", null], "assigned_to": {"id": 1, "id": 2}, "intake": {"fee": {"amount": 4}}}',
        '{"tags": ["a"], "tags": "[\\"b\\"]", "assigned_to": "", "intake": {"fee": {"amount": "4"}}}',
        '{"assigned_to": {"id": 4}, "assigned_to": "gone", "intake": {"fee": {"amount": 4}, "fee": 5}}',
        '{"assigned_to": "{\\"id\\": 4}", "intake": 5, "intake": {"fee": {"amount": 4}}, "tags": ["a"]}',
    ]
    flattened_df = flatten_dockets(table(zip(lines), line="string"))
    expected = [
        (["a", None], 2, 4.0),
        (None, None, None),
        (None, None, None),
        (["a"], None, 4.0),
    ]
    assert listed(flattened_df, "tags assigned_to_id intake_fee_amount") == expected
