SELECT o.* EXCLUDE (lifecycle), c.* EXCLUDE (customer_id), i.* EXCLUDE (order_id),
    p.* EXCLUDE (product_id, specifications, photo_urls), s.* EXCLUDE (seller_id), y.* EXCLUDE (order_id),
    r.* EXCLUDE (order_id), t.product_category_name_english
FROM order_headers o
LEFT JOIN customers c USING (customer_id)
LEFT JOIN order_items i USING (order_id)
LEFT JOIN products p USING (product_id)
LEFT JOIN sellers s USING (seller_id)
LEFT JOIN order_payments y USING (order_id)
LEFT JOIN order_reviews r USING (order_id)
LEFT JOIN category_translation t USING (product_category_name)
