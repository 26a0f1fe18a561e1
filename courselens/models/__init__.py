"""Models that suggest values and relationships for curators to review."""
