SELECT date_trunc('month', order_purchase_timestamp)::DATE AS sales_month, payment_type,
    count(*) AS payments_count, count(DISTINCT order_id) AS orders_count,
    coalesce(sum(payment_value), 0)::DECIMAL(22, 2) AS total_payment_value,
    total_payment_value / nullif(sum(total_payment_value) OVER (PARTITION BY sales_month), 0) AS value_share,
    avg(payment_installments) AS avg_installments
FROM order_payments JOIN order_headers USING (order_id)
GROUP BY sales_month, payment_type
