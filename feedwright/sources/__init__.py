"""Readers for the ERP feeds and the storefront's stored tables. All schemas are explicit, never inferred."""
