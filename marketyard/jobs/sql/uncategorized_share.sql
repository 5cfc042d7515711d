SELECT count(*) AS products_count, count(*) - count(product_category_name) AS no_category,
    count(product_category_name) - count(product_category_name_english) AS no_translation,
    no_category + no_translation AS uncategorized_count,
    100 * uncategorized_count / nullif(products_count, 0) AS uncategorized_percent
FROM products LEFT JOIN category_translation USING (product_category_name)
