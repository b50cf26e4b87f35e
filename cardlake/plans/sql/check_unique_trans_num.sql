-- Transaction keys stored more than once.
SELECT trans_num, count(*) AS copies FROM stored_transactions
WHERE trans_num IS NOT NULL GROUP BY trans_num HAVING count(*) > 1
