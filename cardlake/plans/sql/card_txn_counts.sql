-- Rows per card number; NULL card numbers form one card.
SELECT cc_num, count(*) AS card_txn_count FROM stored_transactions GROUP BY cc_num
