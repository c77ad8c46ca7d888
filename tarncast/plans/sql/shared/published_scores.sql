-- uses: with_crps(pairs = probability_pairs)
SELECT * FROM with_crps WHERE crps IS NOT NULL
