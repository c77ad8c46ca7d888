-- uses: published, bloom_targets
SELECT published.*, y
FROM published JOIN bloom_targets USING (site_id, datetime)
WHERE y IS NOT NULL AND p IS NOT NULL
