"""Column-level building blocks: JSON schemas and shared expressions."""
