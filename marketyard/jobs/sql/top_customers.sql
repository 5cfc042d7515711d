SELECT row_number() OVER (ORDER BY payment_summary.total_payment_value DESC, customer_id)::INTEGER AS position,
    customer_id, segment, order_metrics, payment_summary
FROM {{build_customer_profiles}}
QUALIFY position <= 20
