-- Every row of the newest feature run.
SELECT quarter_label, batch_run_ts, category, state, avg_amt, total_transactions, fraud_count, fraud_rate,
       avg_velocity_per_card
FROM feature_snapshots WHERE batch_run_ts = (SELECT max(batch_run_ts) FROM feature_snapshots)
