"""Execution planning utilities: checkpointing, skew-aware joins and task sizing."""
