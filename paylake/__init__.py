"""paylake: PySpark jobs for a daily batch of inter-bank payments.

See ``paylake.jobs`` for one entry point per job.
"""
