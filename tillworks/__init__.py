"""Retail data validation, star-schema building and sales analytics on PySpark."""

import logging

__version__ = "0.1.0"

logging.getLogger(__name__).addHandler(logging.NullHandler())
