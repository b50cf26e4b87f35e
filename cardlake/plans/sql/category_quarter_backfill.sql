-- Variant B features per (event quarter, category) over every row with an event time.
WITH g AS (
    SELECT lpad(CAST(year(trans_date_trans_time) AS VARCHAR), 4, '0') || '-Q' || CAST(quarter(trans_date_trans_time) AS VARCHAR) AS quarter_label,
           category, count(*) AS total,
           sum(CAST(amt * 100 AS HUGEINT)) AS cents, count(amt) AS n_amt,
           sum(CAST(is_fraud AS HUGEINT)) AS fraud,
           sum(CAST(city_pop AS HUGEINT)) AS pop, count(city_pop) AS n_pop
    FROM stored_transactions
    WHERE trans_date_trans_time IS NOT NULL
    GROUP BY 1, 2
)
SELECT quarter_label, category,
       CAST(sign(cents) * ((((2 * abs(cents) * 10000 + n_amt) // (2 * n_amt)) + 50) // 100) / 10000.0 AS DECIMAL(12,4)) AS avg_amt,
       total AS total_transactions,
       CAST(fraud AS BIGINT) AS fraud_count,
       CAST(sign(fraud) * ((2 * abs(fraud) * 1000000 + total) // (2 * total)) / 1000000.0 AS DECIMAL(8,6)) AS fraud_rate,
       CAST(sign(pop) * ((2 * abs(pop) * 100 + n_pop) // (2 * n_pop)) / 100.0 AS DECIMAL(12,2)) AS avg_city_pop
FROM g
