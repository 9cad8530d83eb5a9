"""tillroll sources."""
