SELECT row_number() OVER (ORDER BY sales_metrics.total_payment_value DESC, city NULLS LAST)::INTEGER
        AS position,
    geo_key, state, city, sales_metrics
FROM {{build_geo_analytics}}
WHERE state = 'SP'
QUALIFY position <= 20
