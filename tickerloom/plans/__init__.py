"""End-to-end write jobs: feed ingestion, store maintenance and publishing analysis results."""
