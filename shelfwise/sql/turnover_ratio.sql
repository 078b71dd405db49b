-- Turnover by value per week group: a ratio of sums, rounded half away from zero.
WITH g AS (
  SELECT period, pg, segment, sum(sales_cost) AS a, sum(av_stock_cost) AS b
  FROM stock_history GROUP BY period, pg, segment
)
SELECT period, pg, segment, CAST(CASE WHEN b IS NULL OR b = 0 OR a IS NULL THEN NULL ELSE sign(a) * sign(b) * ((200 * CAST(abs(a) * 10000000000 AS HUGEINT) + CAST(abs(b) * 10000000000 AS HUGEINT)) // (2 * CAST(abs(b) * 10000000000 AS HUGEINT))) / 100 END AS DECIMAL(18,2)) AS ob_rub FROM g
