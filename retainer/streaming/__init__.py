"""Streaming and incremental maintenance of the per-user and daily tables."""
