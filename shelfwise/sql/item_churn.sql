-- New, gone and kept item codes between consecutive periods.
WITH p AS (
  SELECT period, lag(period) OVER (ORDER BY period) AS prev_period FROM (SELECT DISTINCT period FROM stock_history)
), pairs AS (SELECT DISTINCT period, item_code FROM stock_history)
SELECT p.period, p.prev_period,
  (SELECT count(*) FROM pairs c WHERE c.period = p.period AND NOT EXISTS (SELECT 1 FROM pairs o WHERE o.period = p.prev_period AND o.item_code = c.item_code)) AS new_items,
  (SELECT count(*) FROM pairs o WHERE o.period = p.prev_period AND NOT EXISTS (SELECT 1 FROM pairs c WHERE c.period = p.period AND o.item_code = c.item_code)) AS gone_items,
  (SELECT count(*) FROM pairs c WHERE c.period = p.period AND EXISTS (SELECT 1 FROM pairs o WHERE o.period = p.prev_period AND o.item_code = c.item_code)) AS kept_items
FROM p WHERE p.prev_period IS NOT NULL
