"""Measures, slicers and tables for the risk dashboard."""
