-- Stock at cost and turnover per week by rank and turnover level labels.
WITH g AS (
  SELECT period, rank_turns, level_turns, count(*) AS items,
         CAST(sum(curr_stock_cost) AS DECIMAL(38,10)) AS stock_cost_sum,
         sum(sales_cost) AS a, sum(av_stock_cost) AS b
  FROM stock_history GROUP BY period, rank_turns, level_turns
)
SELECT period, rank_turns, level_turns, items, stock_cost_sum, CAST(CASE WHEN b IS NULL OR b = 0 OR a IS NULL THEN NULL ELSE sign(a) * sign(b) * ((200 * CAST(abs(a) * 10000000000 AS HUGEINT) + CAST(abs(b) * 10000000000 AS HUGEINT)) // (2 * CAST(abs(b) * 10000000000 AS HUGEINT))) / 100 END AS DECIMAL(18,2)) AS ob_rub FROM g
