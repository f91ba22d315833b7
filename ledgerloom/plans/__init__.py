"""The jobs, one module per subject; each job is a function of (spark, base)."""
