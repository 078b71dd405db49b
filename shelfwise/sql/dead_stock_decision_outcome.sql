-- What became of the stock under each decision, by the period in which the decision starts.
WITH d AS (
  SELECT * FROM stock_history WHERE n_descn IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY item_code, n_descn ORDER BY period, id) = 1
), l AS (
  SELECT * FROM stock_history QUALIFY row_number() OVER (PARTITION BY item_code ORDER BY period DESC, id DESC) = 1
)
SELECT d.period AS decided_period, d.n_descn, count(*) AS items,
  sum(d.curr_stock_cost) FILTER (WHERE l.curr_stock_cost IS NOT NULL) AS cost_then,
  sum(l.curr_stock_cost) FILTER (WHERE d.curr_stock_cost IS NOT NULL) AS cost_now,
  count(*) FILTER (WHERE l.curr_stock_qty <= 0) AS cleared_items
FROM d JOIN l USING (item_code)
GROUP BY ALL
