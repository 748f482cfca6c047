"""Storage for job output: published tables and shared scratch space."""
