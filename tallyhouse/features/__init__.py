"""The feature store: point-in-time retrieval for training, latest values for serving."""
