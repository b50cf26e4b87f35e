-- Measures of each group in its quarter's final run, next to those of the calendar quarter before.
WITH final AS (
    SELECT * FROM feature_snapshots
    QUALIFY batch_run_ts = max(batch_run_ts) OVER (PARTITION BY quarter_label)
), single AS (
    SELECT *, try_cast(left(quarter_label, 4) AS int) * 4 + try_cast(right(quarter_label, 1) AS int) AS quarter_no FROM final
    QUALIFY row_number() OVER (PARTITION BY quarter_label, category, state ORDER BY id DESC) = 1
)
SELECT now.quarter_label, now.category, now.state,
       now.avg_amt, before.avg_amt AS previous_avg_amt, now.avg_amt - before.avg_amt AS avg_amt_change,
       now.fraud_rate, before.fraud_rate AS previous_fraud_rate, now.fraud_rate - before.fraud_rate AS fraud_rate_change
FROM single AS now
LEFT JOIN single AS before
  ON before.quarter_no = now.quarter_no - 1
 AND before.category IS NOT DISTINCT FROM now.category AND before.state IS NOT DISTINCT FROM now.state
