"""Delivery delay and item risk analysis."""
