-- uses: ensemble_summaries
SELECT * EXCLUDE (q025, q50, q975) FROM ensemble_summaries
