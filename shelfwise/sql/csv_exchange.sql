-- A lossless round trip returns the stored history unchanged.
SELECT * FROM stock_history
