-- Change of closing stock and cost against the item's previous snapshot.
WITH w AS (
  SELECT item_code, period,
         lag(period) OVER (PARTITION BY item_code ORDER BY period) AS prev_period,
         curr_stock_qty - lag(curr_stock_qty) OVER (PARTITION BY item_code ORDER BY period) AS d_qty,
         curr_stock_cost - lag(curr_stock_cost) OVER (PARTITION BY item_code ORDER BY period) AS d_cost
  FROM stock_history
)
SELECT item_code, period, prev_period, CAST(d_qty AS DECIMAL(29,10)) AS d_qty, CAST(d_cost AS DECIMAL(29,10)) AS d_cost
FROM w WHERE prev_period IS NOT NULL
