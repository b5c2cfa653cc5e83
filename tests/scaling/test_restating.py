"""Restating factors does not shuffle the panel's rows."""

from marketpanel.operators.returns import with_returns
from marketpanel.plans.maintenance import restate_factors
from marketpanel.plans.transform import build_factor_panel
from marketpanel.schemas import DAILY_FACTORS
from tests.support import day, make_dataframe
from tests.usage import generate_synthetic_deliveries, measured


def test_restatement_shuffles_dates_but_not_panel_rows(spark, zone):
    returns = with_returns(generate_synthetic_deliveries(spark, 200, 20))
    panel = build_factor_panel(returns, make_dataframe(spark, [], DAILY_FACTORS), zone)
    factors = make_dataframe(spark, [(day("2023-01-05"), *[0.1] * 5)], DAILY_FACTORS)
    with measured(spark) as usage:
        assert restate_factors(panel, factors).count() == 200
    assert usage.shuffled_rows < 200
    assert panel.read().count() == 200 * 20
