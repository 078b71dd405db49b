-- The twenty dead-stock rows with the most stock at cost per period.
SELECT period, rank, item_code, item, curr_stock_cost FROM (
  SELECT period, CAST(row_number() OVER (PARTITION BY period ORDER BY curr_stock_cost DESC, item_code ASC) AS INTEGER) AS rank,
         item_code, item, curr_stock_cost
  FROM stock_history WHERE nonliq AND curr_stock_cost IS NOT NULL
) WHERE rank <= 20
