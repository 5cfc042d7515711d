SELECT subject, state, count(*) AS total,
    row_number() OVER (PARTITION BY subject ORDER BY count(*) DESC, state) AS position
FROM (
    SELECT 'customers' AS subject, customer_state AS state FROM customers
    UNION ALL SELECT 'sellers', seller_state FROM sellers
    UNION ALL SELECT 'orders', customer_state FROM order_headers JOIN customers USING (customer_id)
)
WHERE state IS NOT NULL
GROUP BY subject, state
