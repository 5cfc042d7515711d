WITH loads AS (
    SELECT customer_id, min(load_no) AS load_no
    FROM (
        SELECT customer_id, 1 AS load_no FROM customers
        UNION ALL SELECT texts[1], 2 FROM {{parts/csv_fields}} WHERE table_name = 'customers' AND width = 5
    )
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT customer_id, load_no, if(load_no = 1, row_number() OVER issued, NULL) AS first_load_sk,
    row_number() OVER issued AS customer_sk
FROM loads
WINDOW issued AS (ORDER BY load_no, customer_id)
