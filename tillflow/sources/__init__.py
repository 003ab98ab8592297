"""Input sources: topic definitions, message buses and stored tables."""
