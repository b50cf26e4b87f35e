-- Lookup of quarter 2025-Q3 and state argument 'ca' (compared upper-cased to the stored column).
SELECT quarter_label, batch_run_ts, category, state, avg_amt, total_transactions, fraud_count, fraud_rate,
       avg_velocity_per_card
FROM feature_snapshots WHERE quarter_label = '2025-Q3' AND state = upper('ca')
