"""DataFrame operators: keys, timed groups, ranking, sketches, routing, validation, layout."""
