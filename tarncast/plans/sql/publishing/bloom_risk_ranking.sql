-- uses: ensemble_summaries
SELECT model_id, reference_datetime,
       (row_number() OVER (PARTITION BY model_id, reference_datetime ORDER BY round(peak, 9) DESC, site_id))::INT AS place,
       site_id, site_name, peak, peak_date
FROM (
    SELECT model_id, reference_datetime, site_id, max(prob) AS peak,
           first(datetime ORDER BY round(prob, 9) DESC, datetime) AS peak_date
    FROM ensemble_summaries
    WHERE prob IS NOT NULL AND datetime - reference_datetime BETWEEN 1 AND 7
    GROUP BY model_id, reference_datetime, site_id
)
LEFT JOIN sites USING (site_id)
QUALIFY place <= 10
