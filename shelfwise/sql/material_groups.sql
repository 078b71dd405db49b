-- Week groups holding at least 100000 at cost.
SELECT period, pg, segment, CAST(sum(curr_stock_cost) AS DECIMAL(38,10)) AS stock_cost_sum
FROM stock_history GROUP BY period, pg, segment
HAVING sum(curr_stock_cost) >= 100000
