"""Spark MLlib models trained on order and customer data."""
