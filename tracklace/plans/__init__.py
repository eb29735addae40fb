"""Multi-stage batch jobs that save their results to a workspace."""
