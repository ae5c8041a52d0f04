"""Data sources and sinks: topics, subscriptions, tables and the load generator."""
