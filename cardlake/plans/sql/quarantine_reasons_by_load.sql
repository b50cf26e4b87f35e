-- Quarantined rows per load and reason; rows without a reason count under NULL.
WITH listed AS (
    SELECT load_id, unnest(CASE WHEN coalesce(len(reasons), 0) = 0 THEN [NULL] ELSE reasons END) AS reason,
           row_no
    FROM (SELECT *, row_number() OVER () AS row_no FROM quarantined_records)
), loads AS (
    SELECT load_id, min(quarantined_at) AS first_quarantined_at FROM quarantined_records GROUP BY load_id
)
SELECT listed.load_id, reason, count(DISTINCT row_no) AS refused_rows, any_value(first_quarantined_at) AS first_quarantined_at
FROM listed JOIN loads ON loads.load_id IS NOT DISTINCT FROM listed.load_id
GROUP BY listed.load_id, reason
