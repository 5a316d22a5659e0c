"""End-to-end batch jobs that read input data and save the results."""
