"""Jobs as DataFrame plans: the star builds, the batch job, incremental
loads, reports, quality checks, approximate answers and models."""
