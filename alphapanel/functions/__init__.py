"""Column-level helpers shared by the plans."""
