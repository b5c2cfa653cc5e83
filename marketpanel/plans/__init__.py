"""End-to-end data lake jobs: ingest, transform, publish and update.

Every job takes its paths as arguments, lets errors propagate and is safe to rerun.
"""
