-- Every row of the tick feed, copies included.
SELECT seq, ticker, as_of, price, exchange, received_at FROM ticks
