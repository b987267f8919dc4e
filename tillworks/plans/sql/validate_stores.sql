SELECT line_id, store_id, store_name, city, state, region, load_date, error_reason FROM checked_stores
