-- Weeks (periods at midnight UTC) inside an item's first..last week with no row for it.
WITH weeks AS (
  SELECT DISTINCT period FROM stock_history WHERE date_trunc('day', timezone('UTC', period)) = timezone('UTC', period)
), spans AS (
  SELECT item_code, min(period) AS first_week, max(period) AS last_week
  FROM stock_history WHERE period IN (SELECT period FROM weeks) GROUP BY item_code
)
SELECT s.item_code, w.period AS missing_period
FROM spans s JOIN weeks w ON w.period > s.first_week AND w.period < s.last_week
WHERE NOT EXISTS (SELECT 1 FROM stock_history h WHERE h.item_code = s.item_code AND h.period = w.period)
