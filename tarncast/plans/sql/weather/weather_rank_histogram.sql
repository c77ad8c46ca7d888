-- uses: members_and_truth
SELECT variable, lead_week, (below + equal // 2)::INT AS truth_rank, count(*) AS n
FROM (
    SELECT variable, lead_week,
           count(*) FILTER (round(member, 9) < round(truth, 9)) AS below,
           count(*) FILTER (round(member, 9) = round(truth, 9)) AS equal
    FROM members_and_truth
    WHERE parameter BETWEEN 0 AND 30
    GROUP BY site_id, run_date, day, variable, lead_week
    HAVING count(*) = 31
)
GROUP BY ALL
