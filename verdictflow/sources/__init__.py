"""Sources and sinks: topics, persisted tables and the reputation service."""
