"""End-to-end pipelines that read inputs, write to a warehouse and report their results."""
