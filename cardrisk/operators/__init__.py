"""DataFrame-to-DataFrame operators: features, lookups, ordering, profiling,
sampling, segments and evaluation metrics."""
