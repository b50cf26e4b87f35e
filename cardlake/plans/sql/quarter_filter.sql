-- Stored transactions with an event time in 2026-Q2 (half-open range).
SELECT id, trans_date_trans_time, cc_num, merchant, category, amt, first, last, gender, street, city, state, zip,
       lat, long, city_pop, job, dob, trans_num, unix_time, merch_lat, merch_long, is_fraud, ingested_at
FROM stored_transactions
WHERE trans_date_trans_time >= TIMESTAMP '2026-04-01 00:00:00' AND trans_date_trans_time < TIMESTAMP '2026-07-01 00:00:00'
