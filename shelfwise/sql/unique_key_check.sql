-- Keys stored more than once.
SELECT period, item_code, count(*) AS n FROM stock_history GROUP BY period, item_code HAVING count(*) > 1
