-- Stock at cost of items turning below 2 per week group (NULL when none).
SELECT period, pg, segment,
       CAST(sum(curr_stock_cost) FILTER (WHERE turns_rub < 2) AS DECIMAL(38,10)) AS stock_cost_turns_lt_2
FROM stock_history GROUP BY period, pg, segment
