"""tillroll operators."""
