"""Multi-step jobs that write tables and persist their progress."""
