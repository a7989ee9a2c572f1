"""Structured Streaming jobs.

Each ``run_*`` function takes source, output and state locations, and a ``Pace``.
When restarted with the same locations, a job resumes from its checkpoint.
"""
