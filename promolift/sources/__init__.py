"""Input readers and persistence for tables and models."""
