"""Preparing text for training language models: one module per operator, and
the jobs over stored tables in :mod:`clickwork.llm.jobs`."""
