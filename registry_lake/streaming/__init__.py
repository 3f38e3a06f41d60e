"""Keeping the curated table current from the save feed read as a stream."""
