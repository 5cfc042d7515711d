SELECT key AS specification_key, count(*) AS products_count,
    count(DISTINCT product_category_name) AS categories_count,
    key IN ('brand', 'model', 'warranty', 'color', 'memory', 'compatibility', 'condition', 'material')
        AS allowed
FROM {{parts/specification_members}} JOIN products USING (product_id)
GROUP BY key
