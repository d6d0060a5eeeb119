"""Structured Streaming upserts of filings and price deliveries."""
