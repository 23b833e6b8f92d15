"""Storage in the target directory: table definitions, atomic multi-table commits and the run log."""
