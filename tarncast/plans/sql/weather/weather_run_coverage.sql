-- uses: target_sites, issue_dates, needed_cells
WITH needed_days AS (
    SELECT site_id, reference_datetime, reference_datetime - 1 AS run_date, unnest(range(31))::INT AS horizon
    FROM target_sites, issue_dates
),
counted AS (
    SELECT site_id, reference_datetime, run_date, horizon, count(driver_member) AS present, count(*) FILTER (usable) AS filled
    FROM needed_days LEFT JOIN needed_cells USING (site_id, run_date, horizon)
    GROUP BY ALL
)
SELECT site_id, reference_datetime, run_date, sum(present)::BIGINT AS n_present, sum(filled)::BIGINT AS n_usable,
       min(horizon) FILTER (present < 31) AS first_gap
FROM counted
GROUP BY ALL
