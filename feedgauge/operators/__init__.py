"""DataFrame transformations.

Event DataFrames must match the output of ``feedgauge.sources.tables``, including ``event_date``.
Unless documented otherwise, operators ignore signed-out rows and do not deduplicate their input.
"""
