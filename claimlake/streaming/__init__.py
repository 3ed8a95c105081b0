"""Streaming versions of the stages and reports. They resume from checkpoints and never drop late data."""
