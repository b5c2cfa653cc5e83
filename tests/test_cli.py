"""Listing and running queries from the command line."""

import pytest
from pyspark.errors import AnalysisException

from marketpanel import catalog, cli
from tests.support import run_reference_sql


def test_lists_every_query_with_description(capsys):
    assert cli.main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == catalog.queries().keys()


def test_query_writes_result_and_fails_if_output_exists(spark, awkward_dir, tmp_path):
    output = str(tmp_path / "result")
    command = ["query", "distinct_periods", "--inputs", awkward_dir, "--output", output]
    assert cli.main(command) == 0
    assert spark.read.parquet(output).count() == len(
        run_reference_sql(awkward_dir, "distinct_periods")
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        cli.main(command)


def test_backfill_writes_only_requested_months(awkward_dir, zone):
    month_args = ["--first", "2023-12", "--last", "2024-01"]
    cli.main(
        ["backfill", "--inputs", awkward_dir, "--processed", zone.path, *month_args]
    )
    assert zone["prices"].partitions() == {(2023, 12), (2024, 1)}
