WITH files AS (
    SELECT file_id, regexp_split_to_array(csv_text, '\r?\n') AS lines FROM history_files
), lines AS (
    SELECT file_id, unnest(kept) AS line, generate_subscripts(kept, 1) - 1 AS record_no
    FROM (SELECT file_id, list_filter(lines, lambda line, i: i = 1 OR line != '') AS kept FROM files)
), raw_cells AS (
    SELECT file_id, record_no, trim(unnest(cells), E' \t\n\x0B\f\r') AS cell, generate_subscripts(cells, 1) AS place
    FROM (SELECT *, regexp_extract_all(line || ',', '(\s*"(?:[^"]|"")*"\s*|[^,]*),', 1) AS cells FROM lines)
), cells AS (
    SELECT * REPLACE (trim(IF(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), E' \t\n\x0B\f\r') AS cell)
    FROM raw_cells
), typed AS (
    SELECT c.file_id, c.record_no, lower(h.cell) AS header,
           IF(lower(c.cell) IN ('', 'na'), NULL, c.cell) AS word,
           IF(regexp_full_match(c.cell, '\d{4}-\d\d-\d\d'), TRY_CAST(c.cell AS DATE), NULL) AS day,
           IF(regexp_full_match(c.cell, '[-+.eE0-9]+') AND isfinite(TRY_CAST(c.cell AS DOUBLE)),
              TRY_CAST(c.cell AS DOUBLE), NULL) AS number
    FROM cells c LEFT JOIN cells h ON h.file_id = c.file_id AND h.place = c.place AND h.record_no = 0
    WHERE c.record_no > 0
)
SELECT file_id, record_no,
       coalesce(max(word) FILTER (header = 'city'), max(word) FILTER (header = 'location')) AS city,
       max(day) FILTER (header = 'date') AS obs_date,
       max(number) FILTER (header = 'aqi') AS aqi,
       coalesce(max(number) FILTER (header = 'pm2.5'), max(number) FILTER (header = 'pm25')) AS pm25,
       max(number) FILTER (header = 'pm10') AS pm10,
       coalesce(max(number) FILTER (header = 'temperature'), max(number) FILTER (header = 'temp')) AS temperature,
       max(number) FILTER (header = 'humidity') AS humidity
FROM typed
GROUP BY file_id, record_no
