"""Tables updated incrementally from event micro-batches, including arbitrarily late data."""
