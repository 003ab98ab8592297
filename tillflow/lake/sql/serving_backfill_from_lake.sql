FROM (
    SELECT *, 'serving' AS origin FROM serving_orders
    UNION ALL
    SELECT * REPLACE (
        CAST(to_json(list_transform(
            items, lambda line: if(line IS NULL, NULL, json_merge_patch('{}', to_json(line)))
        )) AS VARCHAR) AS items
    ), 'lake'
    FROM lake_orders
)
QUALIFY row_number() OVER (
    PARTITION BY order_id, order_timestamp
    ORDER BY
        origin DESC, cart_id DESC, user_id DESC, location DESC, "timestamp" DESC, items DESC,
        cart_total DESC, chaos_type DESC, discount_code DESC, app_version DESC,
        delivery_speed DESC, status DESC
) = 1
