"""Reusable DataFrame transformations shared by the jobs, checks and research modules."""
