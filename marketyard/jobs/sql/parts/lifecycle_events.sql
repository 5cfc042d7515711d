-- One row per lifecycle object, with those of its members that are strings.
WITH lists AS (
    SELECT row_key AS order_id, if(kind = 'object', '[' || valid_text || ']', valid_text) AS list
    FROM {{parts/json_texts}}
    WHERE table_name = 'order_headers' AND kind IN ('array', 'object')
), objects AS (
    SELECT order_id, e.key AS place, e.value AS object FROM lists, json_each(list) e WHERE e.type = 'OBJECT'
), members AS (
    SELECT order_id, place, m.key, CASE WHEN m.type = 'VARCHAR' THEN m.value ->> '$' END AS text
    FROM objects, json_each(object) m
    QUALIFY row_number() OVER (PARTITION BY order_id, place, m.key ORDER BY m.id DESC) = 1
)
SELECT order_id,
    max(text) FILTER (key = 'event') AS event,
    max(text) FILTER (key = 'at') AS at_text,
    max(text) FILTER (key = 'result') AS result
FROM objects LEFT JOIN members USING (order_id, place)
GROUP BY order_id, place
