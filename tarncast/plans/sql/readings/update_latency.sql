WITH delays AS (
    SELECT variable, min(received_at)::DATE - datetime::DATE AS arrived,
           last(received_at ORDER BY update_id)::DATE - datetime::DATE AS settled
    FROM observation_updates
    GROUP BY site_id, datetime, CASE WHEN isfinite(depth_m) THEN depth_m END, variable
)
SELECT variable, delay_days::INT AS delay_days,
       count(*) FILTER (arrived = delay_days) AS n_arrived, count(*) FILTER (settled = delay_days) AS n_settled,
       avg((arrived <= delay_days)::INT) AS share_arrived, avg((settled <= delay_days)::INT) AS share_settled
FROM (SELECT DISTINCT variable, unnest([arrived, settled]) AS delay_days FROM delays) JOIN delays USING (variable)
GROUP BY variable, delay_days
