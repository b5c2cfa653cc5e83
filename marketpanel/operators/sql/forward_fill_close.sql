-- Each bar's close, the last known close and its date.
-- uses: current_bars
SELECT bar.ticker, bar.date, bar.close, known.close AS filled_close, known.date AS filled_from
FROM current_bars bar
ASOF LEFT JOIN (SELECT * FROM current_bars WHERE close IS NOT NULL) known
  ON bar.ticker = known.ticker AND bar.date >= known.date
