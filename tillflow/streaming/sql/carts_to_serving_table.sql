SELECT
    cart_id,
    user_id,
    "timestamp",
    CAST(to_json(list_transform(
        items, lambda line: if(line IS NULL, NULL, json_merge_patch('{}', to_json(line)))
    )) AS VARCHAR) AS items
FROM {clean_records}
WHERE topic = 'carts'
