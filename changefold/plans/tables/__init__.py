"""Individual tables rebuilt from their topics: snapshots, changelogs, materialized replicas and SQL tables."""
