-- The history with rows of wrong periods moved to the right periods.
WITH f AS (SELECT wrong_period, max(right_period) AS right_period FROM period_fixes GROUP BY wrong_period)
SELECT h.id, coalesce(f.right_period, h.period) AS period, h.loaded_ts, h.source_file, h.item, h.item_code, h.article,
       h.segment, h.pg, h.guz, h.gau, h.manager, h.supplier, h.nonliq, h.n_descn, h.level_turns, h.rank_turns,
       h.av_stock_qty, h.sales_qty, h.revenue, h.curr_stock_qty, h.curr_stock_cost, h.sales_cost, h.av_stock_cost,
       h.turns_rub, h.free_stock_q_ty, h.free_stock_cost, h.rezerv_qty, h.rezerv_cost, h.margin, h.prof_pc,
       h.prof_stock, h.payload
FROM stock_history h LEFT JOIN f ON h.period = f.wrong_period
