-- The handed-in cells, with what the two dates and the two numbers mean; null where they mean nothing.
SELECT * EXCLUDE (days, numbers), days[1] AS valid_day, days[2] AS issue_day, numbers[1] AS depth, numbers[2] AS p
FROM (
    SELECT *,
           [if(regexp_full_match(cell, '\d{4}-\d\d-\d\d') AND cell > '0001', try_cast(cell AS DATE), NULL)
            FOR cell IN [datetime, reference_datetime]] AS days,
           [if(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), try_cast(cell AS DOUBLE), NULL)
            FOR cell IN [depth_m, prediction]] AS numbers
    FROM submission_rows
)
