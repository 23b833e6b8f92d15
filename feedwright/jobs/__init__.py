"""Batch entry points. Each reads an input directory, applies the plans and publishes to a target directory."""
