"""Health reports for the topic, landing store, stage and medallion layers."""
