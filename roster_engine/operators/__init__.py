"""DataFrame-to-DataFrame operators: cleaning, validation, ranking, assignment,
roster, coverage, per-person aggregates and schedule positions."""
