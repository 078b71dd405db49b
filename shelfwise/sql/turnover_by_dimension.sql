-- Metrics per period and value of each of four dimensions.
WITH d AS (
  SELECT period, 'manager' AS dimension, manager AS value, curr_stock_cost, sales_cost, av_stock_cost, turns_rub FROM stock_history
  UNION ALL SELECT period, 'supplier', supplier, curr_stock_cost, sales_cost, av_stock_cost, turns_rub FROM stock_history
  UNION ALL SELECT period, 'guz', guz, curr_stock_cost, sales_cost, av_stock_cost, turns_rub FROM stock_history
  UNION ALL SELECT period, 'gau', gau, curr_stock_cost, sales_cost, av_stock_cost, turns_rub FROM stock_history
), g AS (
  SELECT period, dimension, value,
         CAST(sum(curr_stock_cost) AS DECIMAL(38,10)) AS stock_cost_sum,
         sum(sales_cost) AS a, sum(av_stock_cost) AS b,
         CAST(sum(curr_stock_cost) FILTER (WHERE turns_rub < 2) AS DECIMAL(38,10)) AS stock_cost_turns_lt_2
  FROM d GROUP BY period, dimension, value
)
SELECT period, dimension, value, stock_cost_sum, CAST(CASE WHEN b IS NULL OR b = 0 OR a IS NULL THEN NULL ELSE sign(a) * sign(b) * ((200 * CAST(abs(a) * 10000000000 AS HUGEINT) + CAST(abs(b) * 10000000000 AS HUGEINT)) // (2 * CAST(abs(b) * 10000000000 AS HUGEINT))) / 100 END AS DECIMAL(18,2)) AS ob_rub, stock_cost_turns_lt_2 FROM g
