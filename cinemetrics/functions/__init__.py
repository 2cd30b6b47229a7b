"""Column-level building blocks: JSON-line decoding and text parsing expressions."""
