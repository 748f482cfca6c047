"""Multi-step pipelines that publish their tables atomically and can be rerun if interrupted."""
