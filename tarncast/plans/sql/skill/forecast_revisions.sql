-- uses: published
SELECT model_id, site_id, count(*) AS n_revisions, avg(abs(revision)) AS mean_abs_revision, max(abs(revision)) AS max_abs_revision
FROM (
    SELECT model_id, site_id,
           round(avg(mean) - lag(avg(mean)) OVER (PARTITION BY model_id, site_id, datetime ORDER BY reference_datetime), 12) AS revision
    FROM published
    WHERE mean IS NOT NULL
    GROUP BY model_id, site_id, datetime, reference_datetime
)
WHERE revision IS NOT NULL
GROUP BY model_id, site_id
