"""Batch jobs that write data: ingestion, validation, the mart load and their audit records.

Rows with the same `batch_at` form a batch. Each job processes any number of batches in a single
pass, with the same result as processing them sequentially in `batch_at` order.
"""
