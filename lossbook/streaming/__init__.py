"""Structured Streaming jobs that update tables incrementally as records arrive.

Records may arrive months late and must still be processed, so no job sets a watermark. Results are
independent of batch boundaries and arrival order, and restarts neither lose nor duplicate data.
"""
