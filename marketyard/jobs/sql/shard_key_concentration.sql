WITH shares AS (
    SELECT candidate, key, count(*) AS size, size / sum(size) OVER (PARTITION BY candidate) AS share
    FROM {{parts/candidate_keys}}
    GROUP BY candidate, key
)
SELECT candidate, sum(size)::BIGINT AS row_count, count(*) AS group_count,
    sum(if(list_count(key) < len(key), share, 0)) AS null_share, max(share) AS largest_share,
    fsum(share * share) AS hhi
FROM shares
GROUP BY ALL
