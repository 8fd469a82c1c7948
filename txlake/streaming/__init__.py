"""Structured Streaming jobs: the medallion fan-out, the dead-letter validator and watermarked views."""
