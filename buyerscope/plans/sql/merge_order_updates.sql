SELECT * EXCLUDE (is_original),
    CASE WHEN NOT bool_or(is_original) OVER (PARTITION BY order_id) THEN 'inserted'
        WHEN is_original THEN 'kept' ELSE 'updated' END AS change_kind
FROM (SELECT *, true AS is_original FROM shop_orders
    UNION ALL BY NAME SELECT *, false AS is_original FROM order_updates)
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY is_original, exported_at DESC, update_id DESC) = 1
