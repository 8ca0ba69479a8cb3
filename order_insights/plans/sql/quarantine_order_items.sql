WITH judged AS (
    SELECT row_no, order_id, nullif(concat_ws(',',
        CASE WHEN list_count([order_id, order_item_id::TEXT, product_id, seller_id, shipping_limit_date]) < 5
                  OR coalesce(isnan(price), true) OR coalesce(isnan(freight_value), true) THEN 'missing_value' END,
        CASE WHEN order_item_id < 1 THEN 'bad_item_id' END,
        CASE WHEN price <= 0 THEN 'bad_price' END,
        CASE WHEN freight_value < 0 THEN 'bad_freight' END,
        CASE WHEN order_id IS NOT NULL
                  AND NOT EXISTS (FROM raw_orders p WHERE p.order_id = i.order_id) THEN 'unknown_order' END,
        CASE WHEN product_id IS NOT NULL
                  AND NOT EXISTS (FROM raw_products p WHERE p.product_id = i.product_id) THEN 'unknown_product' END,
        CASE WHEN seller_id IS NOT NULL
                  AND NOT EXISTS (FROM raw_sellers p WHERE p.seller_id = i.seller_id) THEN 'unknown_seller' END
    ), '') AS reasons
    FROM raw_order_items i
)
SELECT row_no, order_id, reasons IS NULL AS accepted, reasons FROM judged
