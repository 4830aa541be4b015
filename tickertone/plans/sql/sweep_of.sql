-- The metrics of a table of overridden positions.
WITH changes AS (
    SELECT symbol, variant, count(*) FILTER (predicted_signal <> base_signal) AS changed_signals
    FROM $source GROUP BY ALL
)
SELECT symbol, variant.model_name, variant.threshold, trading_days, changed_signals, signal_changes, final_return,
    final_return_tc, buy_and_hold_return, outperformance, sharpe_ratio, max_drawdown, winning_trades, losing_trades,
    total_trades, win_rate, win_loss_ratio
FROM summary_of($source) JOIN changes USING (symbol, variant)
