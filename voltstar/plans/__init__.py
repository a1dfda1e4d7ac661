"""End-to-end warehouse jobs built from the operators."""
