"""Reports and pipelines."""
