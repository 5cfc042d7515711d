WITH chains AS (
    SELECT unnest([1, 2, 3, 4, 5, 6]) AS chain_no, unnest([
        [[product_id], [product_category_name], [product_category_name_english]],
        [[customer_id], [customer_zip_code_prefix::VARCHAR], [customer_city, customer_state]],
        [[seller_id], [seller_zip_code_prefix::VARCHAR], [seller_city, seller_state]],
        [[order_id], [customer_id], [customer_city, customer_state]],
        [[order_id || '|' || order_item_id], [product_id], [product_category_name]],
        [[order_id || '|' || order_item_id], [seller_id], [seller_city, seller_state]]
    ]) AS terms
    FROM {{orders_wide_extract}}
), per_key AS (
    SELECT chain_no, link_no, terms[link_no][1] AS key,
        greatest(count(DISTINCT terms[link_no + 1][1]), count(DISTINCT terms[link_no + 1][2])) AS versions
    FROM (SELECT *, unnest([1, 2]) AS link_no FROM chains)
    GROUP BY ALL
)
SELECT chain_no, link_no, count(key) AS keys_checked, count(key) FILTER (versions > 1) AS violating_keys,
    violating_keys = 0 AS holds
FROM per_key
GROUP BY chain_no, link_no
