-- Reserved and free stock at cost and the reserved share per week group.
WITH g AS (
  SELECT period, pg, segment,
         CAST(sum(curr_stock_cost) AS DECIMAL(38,10)) AS stock_cost,
         CAST(sum(rezerv_cost) AS DECIMAL(38,10)) AS reserved_cost,
         CAST(sum(free_stock_cost) AS DECIMAL(38,10)) AS free_cost
  FROM stock_history GROUP BY period, pg, segment
)
SELECT period, pg, segment, stock_cost, reserved_cost, free_cost,
       CASE WHEN stock_cost <> 0 THEN CAST(reserved_cost AS DOUBLE) / CAST(stock_cost AS DOUBLE) END AS reserved_share
FROM g
