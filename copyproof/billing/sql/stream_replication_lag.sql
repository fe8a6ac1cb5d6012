SELECT date_trunc('hour', committed_at) AS hour_start, count(*) AS changes,
       count(*) FILTER (lag_us > 600000000) AS late_changes, max(lag_us) AS max_lag_us,
       avg(lag_us) AS mean_lag_us
FROM (
    SELECT DISTINCT change_id, committed_at, epoch_us(arrived_at) - epoch_us(committed_at) AS lag_us
    FROM invoice_changes
) GROUP BY 1
