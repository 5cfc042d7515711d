WITH due AS (
    SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS amount
    FROM order_items
    GROUP BY ALL
), paid AS (
    SELECT order_id, sum(coalesce(payment_value, 0)) AS amount FROM order_payments GROUP BY ALL
)
SELECT order_id, coalesce(due.amount, 0)::DECIMAL(22, 2) AS amount_due,
    coalesce(paid.amount, 0)::DECIMAL(22, 2) AS amount_paid,
    (amount_paid - amount_due)::DECIMAL(22, 2) AS difference,
    CASE WHEN due.amount IS NULL THEN 'no_items' WHEN paid.amount IS NULL THEN 'no_payments'
        WHEN difference = 0 THEN 'balanced' WHEN difference > 0 THEN 'overpaid' ELSE 'underpaid' END AS outcome
FROM order_headers LEFT JOIN due USING (order_id) LEFT JOIN paid USING (order_id)
