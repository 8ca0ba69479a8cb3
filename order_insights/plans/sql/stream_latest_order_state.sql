SELECT order_id, update_id, changed_at, order_status, n_updates, is_late FROM {{latest_updates}}
