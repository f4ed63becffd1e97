"""Spend and fraud reports."""
