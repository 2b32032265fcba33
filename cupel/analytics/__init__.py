"""Customer analytics: demographics, geography and identity resolution."""
