"""Streaming forms of the jobs: bounded live calls, resumable watches,
inbox dedup, snapshot merge, continuous drain and tenant fan-out."""
