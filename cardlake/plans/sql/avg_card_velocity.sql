-- Rows per distinct card (NULL counted as one card), rounded half away from zero to 2 places.
WITH c AS (
    SELECT CAST(count(*) AS HUGEINT) AS n,
           CAST(count(DISTINCT cc_num) + max(CASE WHEN cc_num IS NULL THEN 1 ELSE 0 END) AS HUGEINT) AS cards
    FROM stored_transactions
)
SELECT CAST(((2 * n * 100 + cards) // (2 * cards)) / 100.0 AS DECIMAL(8,2)) AS avg_velocity_per_card
FROM c WHERE n > 0
