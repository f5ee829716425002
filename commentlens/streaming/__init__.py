"""Streaming jobs. Each checkpoints its progress, resumes after a restart, and is safe to replay."""
