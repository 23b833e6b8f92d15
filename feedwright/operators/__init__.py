"""Generic DataFrame operators with no item or customer logic. Each stays parallel when a key is skewed."""
