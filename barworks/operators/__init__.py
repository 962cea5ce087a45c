"""DataFrame-to-DataFrame operators: cleaning, indicators, reports, quality and store logic."""
