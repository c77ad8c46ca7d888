-- uses: stream_latest_observations
SELECT site_id, datetime, depth_m, observation::INT AS y
FROM stream_latest_observations
WHERE variable = 'Bloom_binary_mean' AND observation IN (0, 1)
