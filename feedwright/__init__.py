"""Sync a storefront's master data with ERP snapshots using Apache Spark."""

__version__ = "0.1.0"
