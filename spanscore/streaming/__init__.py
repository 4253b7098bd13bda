"""Structured Streaming jobs: cleaning, inference, ingest, throughput, run status and scores."""
