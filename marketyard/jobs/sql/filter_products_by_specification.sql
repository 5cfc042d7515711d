WITH members AS {{parts/specification_members}}
SELECT product_id, product_category_name, specifications
FROM products
WHERE product_id IN (SELECT product_id FROM members WHERE key = 'color' AND type = 'VARCHAR' AND text = 'black')
    AND product_id IN (SELECT product_id FROM members WHERE key = 'warranty')
