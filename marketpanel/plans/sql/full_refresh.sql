-- The factor panel of the ingested bars.
-- uses: factor_panel(latest_deliveries = ingest_prices) AS member_panel
SELECT * FROM member_panel
