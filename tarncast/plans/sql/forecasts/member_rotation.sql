-- uses: target_sites, needed_cells
SELECT site_id, DATE '2026-02-01' + horizon AS datetime, parameter, horizon, driver_member,
       run_date IS NOT NULL AS has_weather, cumul_wind, longwave, high_rad
FROM (
    SELECT site_id, (turn // 300)::INT AS horizon, (turn % 300 + 1)::INT AS parameter, ((turn + 2) % 31)::INT AS driver_member
    FROM (SELECT site_id, unnest(range(31 * 300)) AS turn FROM target_sites)
)
LEFT JOIN (FROM needed_cells WHERE run_date = '2026-01-31') USING (site_id, horizon, driver_member)
