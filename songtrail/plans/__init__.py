"""End-to-end jobs: snapshot, enrichment, history load and their sinks."""
