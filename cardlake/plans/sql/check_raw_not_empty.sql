-- Input check: row count of the raw table and whether it is above zero.
SELECT count(*) AS row_count, count(*) > 0 AS passed FROM stored_transactions
