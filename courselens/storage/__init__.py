"""Storage for intermediate results, incrementally updated tables and published reports."""
