"""Batch jobs that process profiles from API responses through to the final export."""
