-- Variant A features per (category, state), rounded half away from zero with integer arithmetic.
WITH g AS (
    SELECT category, state,
           count(*) AS total_transactions,
           sum(CAST(amt * 100 AS HUGEINT)) AS cents, count(amt) AS n_amt,
           sum(CAST(is_fraud AS HUGEINT)) AS fraud, count(is_fraud) AS n_fraud
    FROM stored_transactions
    GROUP BY category, state
)
SELECT category, state, total_transactions,
       CAST(sign(cents) * ((((2 * abs(cents) * 10000 + n_amt) // (2 * n_amt)) + 50) // 100) / 10000.0 AS DECIMAL(10,4)) AS avg_amt,
       CAST(fraud AS BIGINT) AS fraud_count,
       CAST(sign(fraud) * ((2 * abs(fraud) * 10000 + n_fraud) // (2 * n_fraud)) / 10000.0 AS DECIMAL(6,4)) AS fraud_rate
FROM g
