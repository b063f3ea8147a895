"""Structured Streaming jobs: routed notifications, hourly status counts,
payload quality counts, poll-decided run outcomes, and the staged table kept
current from arriving payloads.  Every job checkpoints its progress, so a stop
and restart neither loses nor repeats rows."""
