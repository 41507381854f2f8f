"""Structured Streaming jobs: ingest, scoring, running confusion counts and hourly label rates."""
