-- uses: history_daily_means
SELECT * FROM history_daily_means
