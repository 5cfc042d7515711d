WITH fates AS MATERIALIZED {{apply_change_log}}, old AS MATERIALIZED {{build_product_catalog}}, edits AS (
    SELECT table_name, row_key, map(list(column_name), list([new_value])) AS cell
    FROM {{parts/winning_updates}}
    GROUP BY ALL
), kept AS (
    SELECT * FROM fates LEFT JOIN edits USING (table_name, row_key) WHERE key_after IS NOT NULL
), new_categories AS (
    SELECT product_category_name,
        coalesce(cell['product_category_name_english'][1], product_category_name_english) AS product_category_name_english
    FROM category_translation JOIN kept ON table_name = 'category_translation' AND row_key = product_category_name
), new_products AS (
    SELECT key_after AS product_id, specifications, photo_urls,
        coalesce(cell['product_category_name'], [product_category_name])[1] AS product_category_name,
        coalesce(cell['product_weight_g']::INTEGER[], [product_weight_g])[1] AS product_weight_g,
        coalesce(cell['product_length_cm']::INTEGER[], [product_length_cm])[1] AS product_length_cm,
        coalesce(cell['product_height_cm']::INTEGER[], [product_height_cm])[1] AS product_height_cm,
        coalesce(cell['product_width_cm']::INTEGER[], [product_width_cm])[1] AS product_width_cm
    FROM products JOIN kept ON table_name = 'products' AND row_key = product_id
), new_items AS (
    SELECT order_id, coalesce(key_after, product_id) AS product_id, price
    FROM order_items LEFT JOIN kept ON table_name = 'products' AND row_key = product_id
    WHERE order_id NOT IN (SELECT f.row_key FROM fates f WHERE f.table_name = 'order_headers' AND f.key_after IS NULL)
), new AS (
    WITH category_translation AS (FROM new_categories), products AS (FROM new_products), order_items AS (FROM new_items)
    FROM {{build_product_catalog}}
)
SELECT product_id, new.category, new.dimensions, new.sales_metrics, new.review_summary,
    if(new IS NOT DISTINCT FROM old, TIMESTAMP '2019-03-01', TIMESTAMP '2019-04-01') AS updated_at
FROM new LEFT JOIN old USING (product_id)
