"""Streaming and batch analytics for an online shop's carts, orders and deliveries, on PySpark."""

__version__ = "0.1.0"
