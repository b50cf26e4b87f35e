-- First instant of each store label's quarter and of the following quarter.
WITH labels AS (
    SELECT quarter_label AS quarter FROM feature_snapshots
    UNION SELECT batch_quarter FROM quarter_feature_snapshots
), parts AS (
    SELECT quarter, CAST(substr(quarter, 1, 4) AS INTEGER) AS y, CAST(substr(quarter, 7, 1) AS INTEGER) AS q FROM labels
)
SELECT quarter,
       make_timestamp(y, 3 * q - 2, 1, 0, 0, 0) AS quarter_start,
       make_timestamp(y + CASE WHEN q = 4 THEN 1 ELSE 0 END, CASE WHEN q = 4 THEN 1 ELSE 3 * q + 1 END, 1, 0, 0, 0) AS next_quarter_start
FROM parts
