from __future__ import annotations

import json

import pytest

from docketmill.cli import main
from docketmill.sources.results import read_published
from tests.datasets import make_geojson_feature
from tests.helpers import assert_rows, make_docket, outcomes, settings, write_lines


@pytest.fixture
def run(tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    return lambda command, *extra_args: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()] + list(extra_args)
    )


def test_raw_files_to_dashboard_end_to_end(spark, run, tmp_path):
    (tmp_path / "raw").mkdir()
    fields = {"date_filed": "2015-01-05", "nature_of_suit": "440 Civil Rights"}
    write_lines(
        tmp_path / "raw/dockets_a.jsonl",
        make_docket(1, **fields),
        make_docket(2, "nysd", **fields),
        make_docket(3, "okd"),
    )
    feature = make_geojson_feature(
        "Southern District of New York", "Polygon", [[[0, 0], [1, 0], [1, 1], [0, 0]]]
    )
    write_lines(tmp_path / "full.geojson", f'{{"features": [{feature}]}}')
    outcomes("case_id outcome win_bool", (1, "winner", True)).write.parquet(
        str(tmp_path / "delivery")
    )

    run("load --raw @raw --tidy @tidy --store @store")
    run("deliver --source @delivery --table outcomes --store @store")
    run("sync-labels --store @store")
    run("delete --store @store --courts okd")
    run("compact --store @store")
    run("lookup --store @store --out @records --case-ids 1 3")
    run("flatten --raw @raw --out @fields")
    run(
        "export --store @store --out @slice --start 2015-01-01 --codes 440 --courts dcd"
    )
    run("simplify --boundaries @full.geojson --out @light")
    run(
        "dashboard --store @store --boundaries @light --out @panels --period Yearly --codes 440 --courts",
        "Top 5",
    )
    statement = "SELECT case_id, outcome FROM cases LEFT JOIN outcomes USING (case_id)"
    run("sql --store @store --out @joined --statement", statement)

    assert_rows(
        read_published(spark, str(tmp_path / "joined")), "*", (1, "winner"), (2, None)
    )
    assert_rows(
        read_published(spark, str(tmp_path / "records")),
        "kind",
        "case",
        "outcome",
        "missing",
    )
    assert_rows(read_published(spark, str(tmp_path / "fields")), "id", 1, 2, 3)
    assert_rows(
        read_published(spark, str(tmp_path / "slice")), "case_id win_bool", (1, True)
    )
    assert_rows(
        read_published(spark, str(tmp_path / "panels/map")),
        "court_slug filings",
        ("nysd", 1),
    )


def test_dataset_to_scores_end_to_end(spark, run, tmp_path, data_root):
    run("adopt --store @store --data", str(data_root / "sf0.001"))
    run("features --store @store --test-from 2018-01-01 --out @features")
    run("train --store @store --models @models --test-from 2018-01-01 --kinds logistic")
    run(
        "evaluate --store @store --models @models --test-from 2018-01-01 --kinds logistic --out @evaluation"
    )
    run("score --store @store --models @models --out @scores")
    run(
        "query --name volumes.court_ranking --out @ranking --data",
        str(data_root / "sf0.001"),
    )
    held_out_df = read_published(spark, str(tmp_path / "features")).filter(
        "split = 'test' AND label IS NOT NULL"
    )
    assert_rows(
        read_published(spark, str(tmp_path / "evaluation/metrics")),
        "test_cases",
        held_out_df.count(),
    )
    assert (
        read_published(spark, str(tmp_path / "scores"))
        .filter("p_win BETWEEN 0 AND 1")
        .count()
        > 0
    )
    assert (
        read_published(spark, str(tmp_path / "ranking")).filter("is_top").count() == 5
    )


@pytest.mark.parametrize(
    "line",
    [
        "delete --store @store",
        "publish --store @store",
        "lookup --store @store --out @out",
        "fetch --api-root https://x.test --raw @raw --start 2015-01-01 --before 2015-02-01",
        "export --store @store --out @out --start yesterday",
        "transform --raw @raw",
    ],
)
def test_rejects_incomplete_or_invalid_commands(run, line):
    with pytest.raises(SystemExit):
        run(line)


def test_missing_store_raises_instead_of_reading_as_empty(run):
    with pytest.raises(FileNotFoundError, match="no store"):
        run("export --store @stoer --out @slice")
