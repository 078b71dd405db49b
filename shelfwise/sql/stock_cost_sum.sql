-- Closing stock at cost per week, parent group and segment.
SELECT period, pg, segment, CAST(sum(curr_stock_cost) AS DECIMAL(38,10)) AS stock_cost_sum
FROM stock_history GROUP BY period, pg, segment
