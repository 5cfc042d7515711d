SELECT 'customer' AS subject, customer_id AS subject_id, m.total_payment_value AS mart_amount,
    t.total_payment_value AS true_amount, m.customer_segment AS mart_segment, t.customer_segment AS true_segment
FROM {{customer_segments}} m JOIN {{customer_segments_counted_once}} t USING (customer_id)
WHERE mart_amount <> true_amount
UNION ALL
SELECT 'seller', seller_id, m.amount::DECIMAL(22, 2), t.amount::DECIMAL(22, 2), NULL, NULL
FROM (SELECT seller_id, sum(gross_sales) AS amount FROM {{seller_performance_monthly}} GROUP BY ALL) m
JOIN (SELECT seller_id, sum(price) AS amount FROM {{parts/sales_lines}} GROUP BY ALL) t USING (seller_id)
WHERE m.amount <> t.amount
