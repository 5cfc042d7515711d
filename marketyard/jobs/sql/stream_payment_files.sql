SELECT received_at::DATE AS received_day, coalesce(fault, 'accepted') AS outcome, count(*) AS record_count,
    (sum(payment_value) FILTER (fault IS NULL))::DECIMAL(22, 2) AS accepted_value
FROM {{parts/payment_records}}
GROUP BY ALL
