WITH records AS {{parts/payment_records}}, judged AS (
    SELECT record_id, file_name, line_no, payment_value, coalesce(fault, CASE WHEN EXISTS (
        FROM order_payments p WHERE p.order_id = r.order_id AND p.payment_sequential = r.payment_sequential
    ) OR EXISTS (
        FROM records e
        WHERE e.fault IS NULL AND e.record_id < r.record_id
            AND e.order_id = r.order_id AND e.payment_sequential = r.payment_sequential
    ) THEN 'duplicate' END) AS fault
    FROM records r
)
SELECT file_name, count(*) AS record_count, count(fault) AS fault_count, fault_count = 0 AS loaded,
    min(line_no) FILTER (fault IS NOT NULL) AS first_bad_line,
    first(fault ORDER BY line_no, record_id) FILTER (fault IS NOT NULL) AS first_fault,
    if(loaded, sum(payment_value), 0)::DECIMAL(22, 2) AS loaded_value
FROM judged
GROUP BY file_name
