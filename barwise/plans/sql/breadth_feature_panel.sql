SELECT s.date
     , t_adv_issues.close AS adv_issues_close, t_adv_issues.open AS adv_issues_open
     , t_dec_issues.close AS dec_issues_close, t_dec_issues.open AS dec_issues_open
     , t_adv_volume.close AS adv_volume_close, t_adv_volume.open AS adv_volume_open
     , t_dec_volume.close AS dec_volume_close, t_dec_volume.open AS dec_volume_open
     , t_new_highs.close AS new_highs_close, t_new_highs.open AS new_highs_open
     , t_new_lows.close AS new_lows_close, t_new_lows.open AS new_lows_open
     , t_above_ma50.close AS above_ma50_close, t_above_ma50.open AS above_ma50_open
     , t_above_ma200.close AS above_ma200_close, t_above_ma200.open AS above_ma200_open
     , t_tick_index.close AS tick_index_close, t_tick_index.open AS tick_index_open
     , t_trin_index.close AS trin_index_close, t_trin_index.open AS trin_index_open
     , t_up_volume_ratio.close AS up_volume_ratio_close, t_up_volume_ratio.open AS up_volume_ratio_open
     , t_breadth_osc.close AS breadth_osc_close, t_breadth_osc.open AS breadth_osc_open
     , t_put_call_ratio.close AS put_call_ratio_close, t_put_call_ratio.open AS put_call_ratio_open
     , t_vol_term.close AS vol_term_close, t_vol_term.open AS vol_term_open
     , t_hi_lo_index.close AS hi_lo_index_close, t_hi_lo_index.open AS hi_lo_index_open
     , t_bull_bear_pct.close AS bull_bear_pct_close, t_bull_bear_pct.open AS bull_bear_pct_open
     , t_summation_index.close AS summation_index_close, t_summation_index.open AS summation_index_open
FROM (SELECT CAST(unnest(generate_series(DATE '2018-01-01', (SELECT max(CAST(time AS DATE)) FROM breadth_quotes), INTERVAL 1 DAY)) AS DATE) AS date) AS s
LEFT JOIN (SELECT CAST(time AS DATE) AS date, open, close FROM ({{breadth_align_next}}) AS a WHERE indicator = 'adv_issues') AS t_adv_issues ON t_adv_issues.date = s.date
LEFT JOIN (SELECT CAST(time AS DATE) AS date, open, close FROM ({{breadth_align_next}}) AS a WHERE indicator = 'dec_issues') AS t_dec_issues ON t_dec_issues.date = s.date
LEFT JOIN (SELECT CAST(time AS DATE) AS date, open, close FROM ({{breadth_align_next}}) AS a WHERE indicator = 'adv_volume') AS t_adv_volume ON t_adv_volume.date = s.date
LEFT JOIN (SELECT CAST(time AS DATE) AS date, open, close FROM ({{breadth_align_next}}) AS a WHERE indicator = 'dec_volume') AS t_dec_volume ON t_dec_volume.date = s.date
LEFT JOIN (SELECT CAST(time AS DATE) AS date, open, close FROM ({{breadth_align_next}}) AS a WHERE indicator = 'new_highs') AS t_new_highs ON t_new_highs.date = s.date
LEFT JOIN (SELECT CAST(time AS DATE) AS date, open, close FROM ({{breadth_align_next}}) AS a WHERE indicator = 'new_lows') AS t_new_lows ON t_new_lows.date = s.date
LEFT JOIN (SELECT CAST(time AS DATE) AS date, open, close FROM ({{breadth_align_next}}) AS a WHERE indicator = 'above_ma50') AS t_above_ma50 ON t_above_ma50.date = s.date
LEFT JOIN (SELECT CAST(time AS DATE) AS date, open, close FROM ({{breadth_align_next}}) AS a WHERE indicator = 'above_ma200') AS t_above_ma200 ON t_above_ma200.date = s.date
LEFT JOIN (SELECT CAST(time AS DATE) AS date, open, close FROM ({{breadth_align_next}}) AS a WHERE indicator = 'tick_index') AS t_tick_index ON t_tick_index.date = s.date
LEFT JOIN (SELECT CAST(time AS DATE) AS date, open, close FROM ({{breadth_align_next}}) AS a WHERE indicator = 'trin_index') AS t_trin_index ON t_trin_index.date = s.date
LEFT JOIN (SELECT CAST(time AS DATE) AS date, open, close FROM ({{breadth_align_next}}) AS a WHERE indicator = 'up_volume_ratio') AS t_up_volume_ratio ON t_up_volume_ratio.date = s.date
LEFT JOIN (SELECT CAST(time AS DATE) AS date, open, close FROM ({{breadth_align_next}}) AS a WHERE indicator = 'breadth_osc') AS t_breadth_osc ON t_breadth_osc.date = s.date
LEFT JOIN (SELECT CAST(time AS DATE) AS date, open, close FROM ({{breadth_align_next}}) AS a WHERE indicator = 'put_call_ratio') AS t_put_call_ratio ON t_put_call_ratio.date = s.date
LEFT JOIN (SELECT CAST(time AS DATE) AS date, open, close FROM ({{breadth_align_next}}) AS a WHERE indicator = 'vol_term') AS t_vol_term ON t_vol_term.date = s.date
LEFT JOIN (SELECT CAST(time AS DATE) AS date, open, close FROM ({{breadth_align_next}}) AS a WHERE indicator = 'hi_lo_index') AS t_hi_lo_index ON t_hi_lo_index.date = s.date
LEFT JOIN (SELECT CAST(time AS DATE) AS date, open, close FROM ({{breadth_align_next}}) AS a WHERE indicator = 'bull_bear_pct') AS t_bull_bear_pct ON t_bull_bear_pct.date = s.date
LEFT JOIN (SELECT CAST(time AS DATE) AS date, open, close FROM ({{breadth_align_next}}) AS a WHERE indicator = 'summation_index') AS t_summation_index ON t_summation_index.date = s.date
ORDER BY s.date DESC
