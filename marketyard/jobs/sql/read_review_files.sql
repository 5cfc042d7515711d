WITH records AS (SELECT * FROM {{parts/csv_fields}} WHERE table_name = 'order_reviews')
SELECT record_id, false AS malformed, texts[1] AS review_id, texts[2] AS order_id, integers[3] AS review_score,
    texts[4] AS review_comment_title, texts[5] AS review_comment_message, times[6] AS review_creation_date,
    times[7] AS review_answer_timestamp
FROM records
WHERE width = 7
UNION ALL BY NAME SELECT record_id, true AS malformed FROM records WHERE width <> 7
