-- Stock state per (pg, segment) on the latest calendar date of any period.
SELECT pg, segment, count(*) AS items,
       CAST(sum(curr_stock_qty) AS DECIMAL(38,10)) AS stock_qty,
       CAST(sum(curr_stock_cost) AS DECIMAL(38,10)) AS stock_cost,
       CAST(sum(free_stock_cost) AS DECIMAL(38,10)) AS free_cost,
       CAST(sum(rezerv_cost) AS DECIMAL(38,10)) AS reserved_cost,
       CAST(sum(curr_stock_cost) FILTER (WHERE nonliq) AS DECIMAL(38,10)) AS dead_cost
FROM stock_history
WHERE CAST(timezone('UTC', period) AS DATE) = (SELECT max(CAST(timezone('UTC', period) AS DATE)) FROM stock_history)
GROUP BY pg, segment
