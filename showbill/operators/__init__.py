"""Table-level operators: HTML extraction, enrichment joins, hot-key and order-based helpers."""
