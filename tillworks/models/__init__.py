"""Models trained on the staged data and the sales fact table."""
