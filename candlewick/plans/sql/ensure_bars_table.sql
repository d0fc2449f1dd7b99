-- Every landed row and each constraint it breaks.
SELECT seq, symbol, date, 'null_value' AS rule FROM price_bars
WHERE symbol IS NULL OR date IS NULL OR open IS NULL OR high IS NULL OR low IS NULL
   OR close IS NULL OR volume IS NULL
UNION ALL
SELECT seq, symbol, date, 'symbol_too_long' FROM price_bars WHERE length(symbol) > 10
UNION ALL
SELECT p.seq, p.symbol, p.date, 'duplicate_key' FROM price_bars p
JOIN (SELECT symbol, date FROM price_bars GROUP BY symbol, date HAVING count(*) > 1) d
  ON p.symbol = d.symbol AND p.date = d.date
