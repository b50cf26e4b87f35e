-- Each transaction joined with the card's uses in the 24 hours before it; NULL card numbers form one card.
SELECT t.id,
       CASE WHEN t.trans_date_trans_time IS NOT NULL THEN count(e.id) END AS txns_last_day,
       sum(e.amt) AS amt_last_day
FROM stored_transactions t
LEFT JOIN stored_transactions e
  ON e.cc_num IS NOT DISTINCT FROM t.cc_num
 AND e.trans_date_trans_time < t.trans_date_trans_time
 AND e.trans_date_trans_time >= t.trans_date_trans_time - INTERVAL 1 DAY
GROUP BY t.id, t.trans_date_trans_time
