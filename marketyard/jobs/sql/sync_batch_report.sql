WITH versions AS (
    SELECT collection_name, batch_no, key, count(*) AS sent, max(updated_at) AS newest
    FROM {{parts/valid_documents}}
    GROUP BY ALL
), compared AS (
    SELECT *, (
        SELECT max(e.newest) FROM versions e
        WHERE e.collection_name = v.collection_name AND e.key = v.key AND e.batch_no < v.batch_no
    ) AS earlier
    FROM versions v
), batches AS (
    SELECT collection_name, batch_no, count(*) AS processed
    FROM document_feed
    WHERE collection_name IN (
        'product_catalog', 'customer_profiles', 'seller_performance', 'geo_analytics', 'review_documents')
    GROUP BY ALL
)
SELECT collection_name, batch_no, processed,
    (processed - coalesce(sum(sent), 0))::BIGINT AS rejected,
    coalesce(sum(sent - 1), 0)::BIGINT AS duplicated,
    count(key) FILTER (earlier IS NULL) AS inserted,
    count(key) FILTER (newest >= earlier) AS updated,
    count(key) FILTER (newest < earlier) AS stale
FROM batches LEFT JOIN compared USING (collection_name, batch_no)
GROUP BY collection_name, batch_no, processed
