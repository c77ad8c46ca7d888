-- uses: published
SELECT model_id, site_id, reference_datetime, datetime, mean, sd
FROM published
WHERE model_id IN ('climatology', 'persistenceRW') AND datetime BETWEEN '2025-01-01' AND '2026-01-01'
