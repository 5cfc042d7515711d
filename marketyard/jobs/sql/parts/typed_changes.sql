-- Each change once, with its new value as a time and as an integer where it is one.
SELECT DISTINCT *,
    if(regexp_full_match(new_value, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?') AND new_value >= '0001',
        try_cast(new_value AS TIMESTAMP), NULL) AS new_time,
    if(regexp_full_match(new_value, '-?[0-9]+'), try_cast(new_value AS INTEGER), NULL) AS new_integer
FROM row_changes
