"""DataFrame-to-DataFrame operators: feeds, lookups, release, checks and reports."""
