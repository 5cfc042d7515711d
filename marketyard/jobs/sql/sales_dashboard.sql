SELECT row_number() OVER (
    ORDER BY sales_month DESC NULLS FIRST, gross_sales DESC NULLS FIRST, category_name
) AS position, *
FROM {{sales_by_category_monthly}}
