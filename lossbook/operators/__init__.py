"""Skew-resistant DataFrame operators for data with hot keys."""
