-- uses: bloom_members, bloom_targets
WITH ensembles AS (
    SELECT model_id, site_id, reference_datetime, datetime, list(prediction) AS members
    FROM bloom_members WHERE prediction IS NOT NULL GROUP BY ALL
)
SELECT model_id, e.site_id, (e.datetime - reference_datetime)::INT AS horizon, count(*) AS n,
       avg(list_avg([abs(a - y) - list_avg([abs(a - b) FOR b IN members]) / 2 FOR a IN members])) AS mean_crps
FROM ensembles AS e JOIN bloom_targets AS t ON t.site_id = e.site_id AND t.datetime = e.datetime
WHERE y IS NOT NULL
GROUP BY 1, 2, 3
