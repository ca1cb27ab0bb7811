"""Continuous monitoring with Structured Streaming.

Every job resumes from its checkpoint on restart and never writes a row twice. Each micro-batch reads stored history
only for the payers it contains, then runs the same sliced operators as the batch jobs, so a hot payer is never
processed by a single task.
"""
