"""Fraud signals, customer networks and scoring models."""
