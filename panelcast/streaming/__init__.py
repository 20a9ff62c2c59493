"""Structured Streaming jobs.

Forecasts and scores depend on a whole period, and a message may correct an earlier one. These jobs therefore
keep their state in tables rather than on executors, and use the batch operators to recompute the results
affected by each micro-batch. They differ in how they handle late data:

- ``live`` and ``beta_labels`` accept arbitrarily late rows and update their results as rows arrive.
- ``settlement`` closes each period at a deadline, then finalizes its results and evicts its state.
"""
