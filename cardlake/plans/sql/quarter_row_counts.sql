-- Stored transactions per event quarter.
SELECT CASE WHEN trans_date_trans_time IS NOT NULL
            THEN lpad(CAST(year(trans_date_trans_time) AS VARCHAR), 4, '0') || '-Q' || CAST(quarter(trans_date_trans_time) AS VARCHAR)
       END AS quarter_label,
       count(*) AS transactions
FROM stored_transactions GROUP BY 1
