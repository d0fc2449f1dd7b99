-- Each stored symbol with its binance pair, null when it has none.
SELECT s.symbol, 'binance' AS exchange, m.pair
FROM (SELECT DISTINCT symbol FROM price_bars) s
LEFT JOIN (SELECT symbol, pair FROM symbol_map WHERE exchange = 'binance') m USING (symbol)
