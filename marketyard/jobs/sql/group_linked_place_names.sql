WITH RECURSIVE seen AS {{parts/named_places}}, places AS (
    SELECT state, city, sum(uses)::BIGINT AS row_count FROM seen GROUP BY ALL
), links AS (
    SELECT DISTINCT state, a.city AS member, b.city AS neighbour FROM seen a JOIN seen b USING (zip, state)
), reached (state, city, member) AS (
    SELECT state, city, city FROM places
    UNION SELECT state, city, neighbour FROM reached JOIN links USING (state, member)
)
SELECT p.state, p.city, p.row_count, first(m.city ORDER BY m.row_count DESC, m.city) AS group_city,
    count(*) AS group_size
FROM places p JOIN reached r USING (state, city) JOIN places m ON m.state = r.state AND m.city = r.member
GROUP BY ALL
