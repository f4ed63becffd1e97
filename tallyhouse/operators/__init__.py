"""Generic, skew-tolerant DataFrame operators with no payments-specific logic."""
