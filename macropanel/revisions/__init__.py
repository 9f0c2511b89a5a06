"""Revision feed processing: upserts into the cells table and point-in-time queries."""
