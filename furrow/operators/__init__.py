"""Generic DataFrame transformations with no farm-specific logic."""
