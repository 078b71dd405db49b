-- Dead items, their cost and share of stock at cost per week group.
WITH g AS (
  SELECT period, pg, segment,
         count(*) FILTER (WHERE nonliq) AS dead_items,
         CAST(coalesce(sum(curr_stock_cost) FILTER (WHERE nonliq), 0) AS DECIMAL(38,10)) AS dead_cost,
         CAST(sum(curr_stock_cost) AS DECIMAL(38,10)) AS stock_cost
  FROM stock_history GROUP BY period, pg, segment
)
SELECT period, pg, segment, dead_items, dead_cost, stock_cost,
       CASE WHEN stock_cost <> 0 THEN CAST(dead_cost AS DOUBLE) / CAST(stock_cost AS DOUBLE) END AS dead_share
FROM g
