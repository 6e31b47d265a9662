"""Column expressions: null-safe arithmetic, text parsing and markup extraction."""
