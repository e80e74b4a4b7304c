"""Column functions and small reusable DataFrame building blocks."""
