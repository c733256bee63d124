"""Retail sales dashboards over the landed order lines (``retail_txn``)."""
