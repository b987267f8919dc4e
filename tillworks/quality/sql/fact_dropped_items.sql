SELECT order_item_id, load_date, missing_parent, parent_id, parent_reason FROM dropped_lines
