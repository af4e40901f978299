"""Replenishment planning and late-arrival risk."""
