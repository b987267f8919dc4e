SELECT * FROM repaired_orders
