"""Incident lifecycle after booking: change processing, merges and duration metrics."""
