-- Dead stock per week and main supplier.
SELECT period, supplier, count(*) AS dead_items,
       CAST(sum(curr_stock_cost) AS DECIMAL(38,10)) AS dead_cost,
       CAST(sum(curr_stock_qty) AS DECIMAL(38,10)) AS dead_qty
FROM stock_history WHERE nonliq GROUP BY period, supplier
