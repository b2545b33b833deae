"""Structured Streaming versions of the detectors and reports, resumable from checkpoints."""
