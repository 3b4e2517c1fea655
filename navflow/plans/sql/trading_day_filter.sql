-- Ticks dated Monday to Friday and not on a fixed holiday, copies kept.
SELECT seq, ticker, as_of, price, exchange, received_at
FROM ticks
WHERE isodow(as_of) <= 5
  AND month(as_of) * 100 + day(as_of) NOT IN (101, 106, 325, 501, 815, 1028, 1225, 1226)
