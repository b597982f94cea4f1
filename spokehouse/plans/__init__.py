"""Multi-step batch jobs that load, maintain and publish tables."""
