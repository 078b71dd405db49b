-- Stock at cost, turnover ratio (rounded once from the exact quotient) and slow
-- stock per week, parent group and segment, material groups only.
WITH g AS (
  SELECT period, pg, segment,
         CAST(sum(curr_stock_cost) AS DECIMAL(38,10)) AS stock_cost_sum,
         sum(sales_cost) AS a, sum(av_stock_cost) AS b,
         CAST(sum(curr_stock_cost) FILTER (WHERE turns_rub < 2) AS DECIMAL(38,10)) AS stock_cost_turns_lt_2
  FROM stock_history
  GROUP BY period, pg, segment
)
SELECT period, pg, segment, stock_cost_sum,
       CAST(CASE WHEN b IS NULL OR b = 0 OR a IS NULL THEN NULL ELSE sign(a) * sign(b) * ((200 * CAST(abs(a) * 10000000000 AS HUGEINT) + CAST(abs(b) * 10000000000 AS HUGEINT)) // (2 * CAST(abs(b) * 10000000000 AS HUGEINT))) / 100 END AS DECIMAL(18,2)) AS ob_rub,
       stock_cost_turns_lt_2
FROM g
WHERE stock_cost_sum >= 100000
