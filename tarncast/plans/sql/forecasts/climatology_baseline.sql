-- uses: bloom_targets
WITH labels AS (FROM bloom_targets WHERE y IS NOT NULL AND datetime < '2025-01-01')
SELECT days.site_id, day AS datetime, count(y) AS n, avg(y) AS mean, stddev_samp(y) AS sd
FROM (SELECT site_id, DATE '2025-01-01' + unnest(range(366))::INT AS day FROM (SELECT DISTINCT site_id FROM labels)) AS days
LEFT JOIN labels ON labels.site_id = days.site_id AND month(labels.datetime) = month(day)
GROUP BY days.site_id, day
