"""Default dates, experiment groups and random seed for the jobs."""

from datetime import date

RUN_DATE = date(2023, 1, 15)
SEED = 42

# Date range and groups for the A/A test that validates the traffic split.
AA_START = date(2022, 12, 25)
AA_END = date(2022, 12, 31)
AA_GROUPS = (2, 3)

# Date range and (control, treatment) groups for the ranking experiments.
AB_START = date(2023, 1, 1)
AB_END = date(2023, 1, 7)
AB_GROUPS = (1, 2)
AB_PAIRS = ((1, 2), (0, 3))

# The later ranking trial, whose events are stored in a separate table.
TRIAL_START = date(2023, 1, 16)
TRIAL_END = date(2023, 1, 22)
TRIAL_GROUPS = (5, 6)

# All groups except the holdout, and the start of the baseline period used for test planning.
TRAFFIC_GROUPS = (0, 1, 2, 3)
PLANNING_START = date(2022, 12, 18)

# Arrival dates that start a new batch when historical data is replayed incrementally.
BATCH_STARTS = (date(2023, 1, 8), date(2023, 1, 15))

# Exclusive arrival-date cutoffs for the runs that assign users to groups.
ASSIGNMENT_CUTOFFS = (date(2023, 1, 8), date.max)

# Models are trained on data before this date and evaluated on the week starting on it.
MODEL_CUTOFF = date(2023, 1, 8)
