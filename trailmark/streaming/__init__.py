"""Structured Streaming jobs over staged deliveries (file streams, foreachBatch, watermarks)."""
