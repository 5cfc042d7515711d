SELECT row_number() OVER (ORDER BY total_payment_value DESC, customer_id) AS position, *
FROM {{customer_segments}}
