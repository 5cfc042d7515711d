SELECT table_name, row_key, kind AS found_kind
FROM {{parts/json_texts}}
WHERE table_name = 'products' AND kind <> 'object'
    OR table_name = 'order_headers' AND kind NOT IN ('array', 'object')
