"""tillroll functions."""
