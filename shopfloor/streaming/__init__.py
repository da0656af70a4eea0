"""Streaming versions of the loads and aggregations. Each can safely restart between or during micro-batches."""
