"""tillroll plans."""
