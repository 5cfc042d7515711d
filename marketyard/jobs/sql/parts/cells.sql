-- Every cell of the nine tables, with its type and its value as text.
SELECT table_name, column_name, cell.type, cell.value
FROM (
    SELECT 'category_translation' AS table_name, * FROM (
        SELECT {'type': typeof(COLUMNS(*)), 'value': COLUMNS(*)::VARCHAR} FROM category_translation
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'customers', * FROM (
        SELECT {'type': typeof(COLUMNS(*)), 'value': COLUMNS(*)::VARCHAR} FROM customers
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'sellers', * FROM (
        SELECT {'type': typeof(COLUMNS(*)), 'value': COLUMNS(*)::VARCHAR} FROM sellers
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'products', * FROM (
        SELECT {'type': typeof(COLUMNS(*)), 'value': COLUMNS(*)::VARCHAR} FROM products
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'order_headers', * FROM (
        SELECT {'type': typeof(COLUMNS(*)), 'value': COLUMNS(*)::VARCHAR} FROM order_headers
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'order_items', * FROM (
        SELECT {'type': typeof(COLUMNS(*)), 'value': COLUMNS(*)::VARCHAR} FROM order_items
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'order_payments', * FROM (
        SELECT {'type': typeof(COLUMNS(*)), 'value': COLUMNS(*)::VARCHAR} FROM order_payments
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'order_reviews', * FROM (
        SELECT {'type': typeof(COLUMNS(*)), 'value': COLUMNS(*)::VARCHAR} FROM order_reviews
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'geolocation', * FROM (
        SELECT {'type': typeof(COLUMNS(*)), 'value': COLUMNS(*)::VARCHAR} FROM geolocation
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
)
