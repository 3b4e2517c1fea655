-- Distinct tickers each investor needs priced.
SELECT DISTINCT investor_id, ticker FROM holdings
