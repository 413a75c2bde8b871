"""Sources: topics, HTTP endpoints, API snapshots and files."""
