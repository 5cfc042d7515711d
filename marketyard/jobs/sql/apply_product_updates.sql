WITH accepted AS (
    SELECT * FROM {{parts/typed_changes}}
    WHERE table_name = 'products' AND operation = 'update' AND row_key IN (SELECT product_id FROM products) AND (
        column_name = 'product_category_name'
        OR column_name IN ('product_name_lenght', 'product_description_lenght', 'product_photos_qty',
            'product_weight_g', 'product_length_cm', 'product_height_cm', 'product_width_cm')
            AND (new_value IS NULL OR new_integer BETWEEN 0 AND 2147483647)
    )
), versions AS (
    SELECT *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM products)
    UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE (product_id))))
    UNION ALL BY NAME SELECT row_key AS product_id, * FROM accepted
), cells AS (
    SELECT product_id, column_name, count(change_id) AS changes, max(changed_at) AS changed_at,
        first(new_value ORDER BY changed_at DESC NULLS LAST, change_id DESC) AS value
    FROM versions
    GROUP BY ALL
), updated AS (
    SELECT product_id, map(list(column_name), list(value)) AS cell, sum(changes)::BIGINT AS changes_accepted,
        coalesce(max(changed_at), TIMESTAMP '2019-03-01') AS updated_at
    FROM cells
    GROUP BY ALL
)
SELECT product_id, cell['product_category_name'] AS product_category_name,
    cell['product_name_lenght']::INTEGER AS product_name_lenght,
    cell['product_description_lenght']::INTEGER AS product_description_lenght,
    cell['product_photos_qty']::INTEGER AS product_photos_qty,
    cell['product_weight_g']::INTEGER AS product_weight_g,
    cell['product_length_cm']::INTEGER AS product_length_cm,
    cell['product_height_cm']::INTEGER AS product_height_cm,
    cell['product_width_cm']::INTEGER AS product_width_cm,
    changes_accepted, updated_at
FROM updated
