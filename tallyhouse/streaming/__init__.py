"""Structured Streaming jobs.

Data may arrive arbitrarily late, so a watermark cannot be used to bound a state store. The jobs
persist their state in tables instead, and every micro-batch is processed idempotently.
"""
