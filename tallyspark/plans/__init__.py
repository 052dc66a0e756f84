"""Multi-stage jobs: validated ingest, quarantine loads, incremental merges,
derived-table refreshes, analytics and dashboard builds, and the end-to-end
run that chains them."""
