-- Variant A snapshots as of each quarter's first instant up to 2026-10-15, except for runs that are stored already.
WITH runs AS (
    SELECT CAST(t AS TIMESTAMP) AS run
    FROM range(TIMESTAMP '1990-01-01', TIMESTAMP '2026-10-15 00:00:01', INTERVAL 3 MONTH) q(t)
    WHERE CAST(t AS TIMESTAMP) NOT IN (SELECT batch_run_ts FROM feature_snapshots)
), known AS (
    SELECT run, r.* FROM runs JOIN stored_transactions r ON r.ingested_at < run
), g AS (
    SELECT run, category, state, count(*) AS total_transactions,
           sum(CAST(amt * 100 AS HUGEINT)) AS cents, count(amt) AS n_amt,
           sum(CAST(is_fraud AS HUGEINT)) AS fraud, count(is_fraud) AS n_fraud
    FROM known GROUP BY ALL
), v AS (
    SELECT run, CAST(count(*) AS HUGEINT) AS n,
           CAST(count(DISTINCT cc_num) + max(CASE WHEN cc_num IS NULL THEN 1 ELSE 0 END) AS HUGEINT) AS cards
    FROM known GROUP BY run
)
SELECT format('{:04d}-Q{}', year(run), quarter(run)) AS quarter_label, run AS batch_run_ts, category, state,
       CAST(sign(cents) * ((((2 * abs(cents) * 10000 + n_amt) // (2 * n_amt)) + 50) // 100) / 10000.0 AS DECIMAL(10,4)) AS avg_amt,
       total_transactions,
       CAST(fraud AS BIGINT) AS fraud_count,
       CAST(sign(fraud) * ((2 * abs(fraud) * 10000 + n_fraud) // (2 * n_fraud)) / 10000.0 AS DECIMAL(6,4)) AS fraud_rate,
       CAST(((2 * n * 100 + cards) // (2 * cards)) / 100.0 AS DECIMAL(8,2)) AS avg_velocity_per_card
FROM g JOIN v USING (run)
