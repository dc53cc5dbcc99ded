"""Data sources and sinks: topics, stored tables, exports and backups."""
