-- Rows loaded, rows in 2026-Q2, and rows each variant would write.
WITH q AS (
    SELECT * FROM stored_transactions
    WHERE trans_date_trans_time >= TIMESTAMP '2026-04-01 00:00:00' AND trans_date_trans_time < TIMESTAMP '2026-07-01 00:00:00'
)
SELECT (SELECT count(*) FROM stored_transactions) AS loaded,
       (SELECT count(*) FROM q) AS in_quarter,
       (SELECT count(*) FROM (SELECT DISTINCT category, state FROM stored_transactions)) AS written_a,
       (SELECT count(*) FROM (SELECT DISTINCT category FROM q)) AS written_b
