"""Structured Streaming jobs: device subscriptions, the motion store, thermostat alerts, the
message archive, the washer change feed and vibration count windows. Every job checkpoints to
a folder under its output root, so a stopped job resumes without losing or repeating data."""
