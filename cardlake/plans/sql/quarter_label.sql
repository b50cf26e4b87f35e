-- Event quarter of each stored transaction.
SELECT id, CASE WHEN trans_date_trans_time IS NOT NULL
                THEN lpad(CAST(year(trans_date_trans_time) AS VARCHAR), 4, '0') || '-Q' || CAST(quarter(trans_date_trans_time) AS VARCHAR)
           END AS quarter_label
FROM stored_transactions
