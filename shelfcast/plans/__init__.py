"""Jobs that read from input paths and save their results. Each job is safe to rerun at any time."""
