"""Multi-step jobs built from the operators, and one entry per report."""
