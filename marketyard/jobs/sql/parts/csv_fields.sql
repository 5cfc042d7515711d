-- Data records with their fields as text, and as each type that a field may have. Broken quoting gives none.
WITH split AS (
    SELECT *, CASE WHEN regexp_full_match(record_text || ',', '(("([^"]|"")*"|[^",]*),)*')
        THEN regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) ELSE [] END AS raw
    FROM csv_records
    WHERE line_no > 1
), unquoted AS (
    SELECT *, [if(starts_with(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f) FOR f IN raw] AS bare
    FROM split
), present AS (
    SELECT *, [if(f IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN'), NULL, f) FOR f IN bare] AS texts FROM unquoted
)
SELECT record_id, table_name, file_name, line_no, received_at, texts, len(texts) AS width,
    [if(regexp_full_match(f, '-?[0-9]+'), try_cast(f AS INTEGER), NULL) FOR f IN texts] AS integers,
    [if(regexp_full_match(f, '-?[0-9]+(\.[0-9]+)?'), try_cast(f AS DECIMAL(12, 2)), NULL) FOR f IN texts]
        AS amounts,
    [if(regexp_full_match(f, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?') AND f >= '0001',
        try_cast(f AS TIMESTAMP), NULL) FOR f IN texts] AS times
FROM present
