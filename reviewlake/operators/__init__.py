"""DataFrame-to-DataFrame operators: scoping, ordering, keep-last, cleaning,
tallies and activity metrics."""
