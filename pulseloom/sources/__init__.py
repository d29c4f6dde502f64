"""Input readers and output tables for the platform's jobs."""
