"""Multi-step batch jobs that persist their outputs and report the results."""
