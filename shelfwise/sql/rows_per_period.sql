-- Rows per exact period, newest first.
SELECT period, count(*) AS n, CAST(row_number() OVER (ORDER BY period DESC) AS INTEGER) AS pos
FROM stock_history GROUP BY period
