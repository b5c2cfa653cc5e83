"""Data quality checks for the raw feed, ticker histories and cross-source coverage."""
