"""Streaming jobs. They never drop late data, and they resume from their checkpoints on restart."""
