-- Stock at cost per week group, split by the item's weeks in a row without a sale.
WITH s AS (
  SELECT item_code, date_trunc('week', period) AS week, sales_qty FROM stock_history
  UNION ALL SELECT item_code, date_trunc('week', period), sales_qty FROM sales_archive
), w AS (
  SELECT item_code, week, coalesce(bool_or(sales_qty > 0), false) AS sold FROM s GROUP BY ALL
), u AS (
  SELECT a.item_code, a.week, count(*) FILTER (WHERE b.week > coalesce(a.last_sold, TIMESTAMP '0001-01-01')) AS unsold
  FROM (
    SELECT x.item_code, x.week, (SELECT max(y.week) FROM w y WHERE y.item_code = x.item_code AND y.sold AND y.week <= x.week) AS last_sold
    FROM w x
  ) a JOIN w b ON a.item_code = b.item_code AND b.week <= a.week
  GROUP BY a.item_code, a.week
)
SELECT h.period, h.pg, h.segment,
  CASE WHEN unsold = 0 THEN '0' WHEN unsold < 4 THEN '1-3' WHEN unsold < 13 THEN '4-12' ELSE '13+' END AS bucket,
  count(*) AS items, sum(h.curr_stock_cost) AS stock_cost
FROM stock_history h JOIN u ON h.item_code = u.item_code AND date_trunc('week', h.period) = u.week
GROUP BY ALL
