"""DataFrame-to-DataFrame steps: cleaning rules, reports, checks and sketches."""
