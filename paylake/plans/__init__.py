"""Multi-step plans: incremental maintenance of the fact and the daily run."""
