"""Models fitted to event data: CTR distributions, per-user predictions and audience segments."""
