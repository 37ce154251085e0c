"""End-to-end batch jobs: ingest, conform, parameter scoring, step report and yield model."""
