"""Structured Streaming jobs: event ingestion, rating upserts and scoring.

Each job reads files with a declared schema, checkpoints its progress, and
writes through an idempotent sink, so a stop and restart at any point neither
loses nor repeats rows."""
