WITH known AS (
    SELECT DISTINCT state, city FROM {{parts/named_places}}
    QUALIFY row_number() OVER (PARTITION BY zip ORDER BY uses DESC, state, city) = 1
), typed AS (
    SELECT state, lower(trim(written, ' ')) AS city, count(*) AS party_count
    FROM (
        SELECT customer_state AS state, customer_city AS written FROM customers
        UNION ALL SELECT seller_state, seller_city FROM sellers
    )
    WHERE state IS NOT NULL AND city <> ''
    GROUP BY ALL
), trigrams AS (
    SELECT city, unnest(grams) AS gram, len(grams) AS size
    FROM (
        SELECT city, list_distinct([substr('  ' || city || ' ', i, 3) FOR i IN range(1, length(city) + 2)])
            AS grams
        FROM (SELECT city FROM known UNION SELECT city FROM typed)
    )
), best AS (
    SELECT state, a.city, b.city AS matched_city, count(*) / (a.size + b.size - count(*)) AS similarity
    FROM (SELECT * FROM typed JOIN trigrams USING (city)) a
    JOIN (SELECT * FROM known JOIN trigrams USING (city)) b USING (state, gram)
    GROUP BY state, a.city, b.city, a.size, b.size
    HAVING similarity >= 0.3
    QUALIFY row_number() OVER (PARTITION BY state, a.city ORDER BY similarity DESC, b.city) = 1
)
SELECT * FROM typed LEFT JOIN best USING (state, city)
