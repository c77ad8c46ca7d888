-- uses: with_crps(pairs = baseline_pairs)
SELECT * EXCLUDE (mean, sd) FROM with_crps
