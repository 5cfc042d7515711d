SELECT product_id,
    list_contains(photo_urls, 'https://img.shop.example/stock/box.jpg')::INTEGER
        + list_contains(photo_urls, 'https://img.shop.example/stock/size-chart.jpg')::INTEGER AS matched_urls,
    matched_urls = 2 AS has_all, list_count(photo_urls)::INTEGER AS photo_count
FROM products
WHERE matched_urls > 0
