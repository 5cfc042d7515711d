WITH linked AS (
    SELECT *, product_category_name_english IS NOT NULL AND product_category_name IN (
        SELECT row_key FROM row_changes WHERE table_name = 'category_translation' AND operation = 'delete'
    ) AS unlinked
    FROM products LEFT JOIN category_translation USING (product_category_name)
)
SELECT product_id, product_category_name, if(unlinked, NULL, product_category_name_english) AS linked_category,
    unlinked, if(unlinked, TIMESTAMP '2019-04-01', TIMESTAMP '2019-03-01') AS updated_at
FROM linked
