"""Streaming jobs that apply feed files to the target as they land.

Late data is never dropped. Instead of using a watermark, each stream tracks the source positions it has applied
in a state table in the target, and a row takes effect only if it takes precedence over the stored position.
"""
