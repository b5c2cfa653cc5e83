"""Stale close detection needs no aggregation, and its task count scales with the bar count."""

from marketpanel.quality.queries import stale_close_runs
from marketpanel.session import configured
from marketpanel.tasks import ROWS_PER_TASK_SETTING
from tests.support import day, history, collect_sorted_rows, write_inputs


def test_detects_stale_runs_in_bounded_tasks_without_aggregation(
    spark, tmp_path, capsys
):
    closes = [None] * 5 + [1.0, None, 1.0, None, None, 2.0] + [1.0] * 6
    bars = [bar for ticker in "ABCDEFGHIJ" for bar in history(ticker, closes)]
    with configured(spark, {ROWS_PER_TASK_SETTING: "17"}):
        runs = stale_close_runs(spark, write_inputs(tmp_path, price_bars=bars))
    runs.explain()
    assert "Aggregate" not in capsys.readouterr().out
    assert runs.rdd.getNumPartitions() == 10
    assert collect_sorted_rows(runs.filter("ticker = 'A'")) == [
        ("A", day("2024-01-08"), day("2024-01-12"), 1.0, 5, 3),
        ("A", day("2024-01-16"), day("2024-01-23"), 1.0, 6, 0),
    ]
