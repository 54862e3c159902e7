"""Sources and sinks: topics, a message broker, table exports, and append-only and merge-on-read tables."""
