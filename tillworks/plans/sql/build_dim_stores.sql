SELECT DISTINCT store_id, store_name, region FROM staged_stores
