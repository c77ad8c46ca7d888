WITH split AS (
    SELECT line_id, file_name,
           CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){5}')
                THEN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),', 1)
           END AS quoted
    FROM observation_lines
    WHERE line NOT IN ('', 'datetime,site_id,depth_m,variable,observation')
),
unquoted AS (
    SELECT *, [nullif(nullif(if(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell), ''), 'NA') FOR cell IN quoted] AS cells
    FROM split
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(cells[1], '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ)?') AND cells[1] > '0001'
                THEN try_cast(cells[1] AS TIMESTAMP)
           END AS moment,
           [CASE WHEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(cell AS DOUBLE))
                 THEN cell::DOUBLE
            END FOR cell IN cells] AS numbers
    FROM unquoted
)
SELECT line_id, file_name,
       CASE WHEN cells IS NULL THEN 'bad_shape'
            WHEN cells[1] IS NULL OR cells[2] IS NULL OR cells[4] IS NULL THEN 'missing_key'
            WHEN moment IS NULL THEN 'bad_datetime'
            WHEN (cells[3] IS NOT NULL AND numbers[3] IS NULL) OR (cells[5] IS NOT NULL AND numbers[5] IS NULL) THEN 'bad_number'
            ELSE 'ok'
       END AS status,
       if(status = 'ok', moment, NULL) AS datetime,
       if(status = 'ok', cells[2], NULL) AS site_id,
       if(status = 'ok', numbers[3], NULL) AS depth_m,
       if(status = 'ok', cells[4], NULL) AS variable,
       if(status = 'ok', numbers[5], NULL) AS observation
FROM typed
