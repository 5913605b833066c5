"""DataFrame transformations for preparing, profiling and ranking ratings."""
