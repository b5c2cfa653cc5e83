-- Every current bar with its six returns.
-- uses: daily_returns
SELECT * FROM daily_returns
