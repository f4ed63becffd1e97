"""The star schema: staging views, dimensions, the transaction fact table and its measures."""
