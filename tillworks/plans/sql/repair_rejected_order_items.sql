SELECT * FROM repaired_order_items
