-- uses: with_crps(pairs = member_pairs)
SELECT * RENAME (mean AS mean_pred, sd AS sd_pred) FROM with_crps
