"""Data sources and sinks: tables, topic, landing store and CSV deliveries."""
