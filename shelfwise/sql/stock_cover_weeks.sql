-- Weeks of stock cover per week group: stock at cost over cost of sales, rounded once.
WITH g AS (
  SELECT period, pg, segment,
         CAST(sum(curr_stock_cost) AS DECIMAL(38,10)) AS stock_cost_sum,
         CAST(sum(sales_cost) AS DECIMAL(38,10)) AS sales_cost_sum,
         sum(curr_stock_cost) AS a, sum(sales_cost) AS b
  FROM stock_history GROUP BY period, pg, segment
)
SELECT period, pg, segment, stock_cost_sum, sales_cost_sum, CAST(CASE WHEN b IS NULL OR b = 0 OR a IS NULL THEN NULL ELSE sign(a) * sign(b) * ((200 * CAST(abs(a) * 10000000000 AS HUGEINT) + CAST(abs(b) * 10000000000 AS HUGEINT)) // (2 * CAST(abs(b) * 10000000000 AS HUGEINT))) / 100 END AS DECIMAL(18,2)) AS cover_weeks FROM g
