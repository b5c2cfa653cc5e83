"""Models trained on the panel: forecasts, styles, regimes and a backtest."""
