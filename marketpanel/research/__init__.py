"""Analytics on the returns and the factor panel: risk, exposures, signals and portfolios.

Inputs are unique per ticker and date, whether they come from `Market` or from a stored zone.
"""
