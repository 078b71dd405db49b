-- Groups of the weekly metrics ordered by stock at cost in the latest period.
WITH g AS (
  SELECT period, pg, segment, CAST(sum(curr_stock_cost) AS DECIMAL(38,10)) AS stock_cost_sum
  FROM stock_history GROUP BY period, pg, segment HAVING sum(curr_stock_cost) >= 100000
), l AS (SELECT max(period) AS latest FROM g),
k AS (
  SELECT DISTINCT pg, segment FROM g
)
SELECT k.pg, k.segment, x.stock_cost_sum AS latest_stock_cost_sum,
       CAST(row_number() OVER (ORDER BY x.stock_cost_sum DESC NULLS LAST, k.pg ASC NULLS LAST, k.segment ASC NULLS LAST) AS INTEGER) AS pos
FROM k LEFT JOIN (SELECT g.* FROM g, l WHERE g.period = l.latest) x
  ON x.pg IS NOT DISTINCT FROM k.pg AND x.segment IS NOT DISTINCT FROM k.segment
