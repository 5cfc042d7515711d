WITH sizes AS (
    SELECT distribution, key[1] AS group_value, count(*) AS row_count
    FROM {{parts/candidate_keys}}
    JOIN (VALUES
        ('product_category', 'products_by_category'), ('item_category', 'items_by_category'),
        ('seller_state', 'sellers_by_state')
    ) names (candidate, distribution) USING (candidate)
    GROUP BY ALL
)
SELECT distribution,
    row_number() OVER (PARTITION BY distribution ORDER BY row_count DESC, group_value NULLS LAST)::INTEGER
        AS position,
    group_value, row_count, row_count / sum(row_count) OVER (PARTITION BY distribution) AS share
FROM sizes
QUALIFY position <= 5
