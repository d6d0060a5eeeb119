"""Vendor readers, listings, fundamentals and the bundle store."""
