-- The bodies whose updated_at is a well-formed date, with its clock time.
SELECT feed_id, try_strptime(value ->> '$', '%Y-%m-%dT%H:%M:%SZ') AS updated_at
FROM {{parts/document_members}}
WHERE steps = ['updated_at', '$date'] AND type = 'VARCHAR' AND updated_at >= TIMESTAMP '0001-01-01'
    AND regexp_full_match(value ->> '$', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\dZ')
