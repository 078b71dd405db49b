-- Metrics per week group beside their change against the previous period of the table.
WITH g AS (
  SELECT period, pg, segment,
         CAST(sum(curr_stock_cost) AS DECIMAL(38,10)) AS stock_cost_sum,
         sum(sales_cost) AS a, sum(av_stock_cost) AS b,
         CAST(sum(curr_stock_cost) FILTER (WHERE turns_rub < 2) AS DECIMAL(38,10)) AS stock_cost_turns_lt_2
  FROM stock_history GROUP BY period, pg, segment
), m AS (
  SELECT period, pg, segment, stock_cost_sum, CAST(CASE WHEN b IS NULL OR b = 0 OR a IS NULL THEN NULL ELSE sign(a) * sign(b) * ((200 * CAST(abs(a) * 10000000000 AS HUGEINT) + CAST(abs(b) * 10000000000 AS HUGEINT)) // (2 * CAST(abs(b) * 10000000000 AS HUGEINT))) / 100 END AS DECIMAL(18,2)) AS ob_rub, stock_cost_turns_lt_2 FROM g
), p AS (
  SELECT period, lag(period) OVER (ORDER BY period) AS prev_period
  FROM (SELECT DISTINCT period FROM stock_history)
)
SELECT m.period, m.pg, m.segment, m.stock_cost_sum, m.ob_rub, m.stock_cost_turns_lt_2, p.prev_period,
       CAST(m.stock_cost_sum - o.stock_cost_sum AS DECIMAL(38,10)) AS d_stock_cost_sum,
       CAST(m.ob_rub - o.ob_rub AS DECIMAL(18,2)) AS d_ob_rub,
       CAST(m.stock_cost_turns_lt_2 - o.stock_cost_turns_lt_2 AS DECIMAL(38,10)) AS d_stock_cost_turns_lt_2
FROM m JOIN p ON m.period = p.period
LEFT JOIN m o ON o.period = p.prev_period AND o.pg IS NOT DISTINCT FROM m.pg AND o.segment IS NOT DISTINCT FROM m.segment
