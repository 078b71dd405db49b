-- Latest consecutive dead-stock rows per item.
WITH b AS (
  SELECT item_code, max(period) FILTER (WHERE nonliq IS NOT TRUE) AS last_break FROM stock_history GROUP BY item_code
)
SELECT h.item_code, CAST(count(*) AS INTEGER) AS streak, min(h.period) AS since_period, max(h.period) AS last_period
FROM stock_history h JOIN b USING (item_code)
WHERE b.last_break IS NULL OR h.period > b.last_break
GROUP BY h.item_code
