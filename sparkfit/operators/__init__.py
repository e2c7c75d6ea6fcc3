"""DataFrame operators: cleaning, grouping, splitting, models, metrics and image transforms."""
