SELECT * FROM {{histograms}}
WHERE column_name IN ('price', 'freight_value', 'payment_value', 'product_weight_g', 'geolocation_lat',
                      'geolocation_lng', 'order_purchase_timestamp')
