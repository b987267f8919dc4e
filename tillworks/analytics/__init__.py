"""Analytics on the sales fact table by time period, store, product, customer and basket."""
