"""DataFrame functions for census preprocessing, profiling and income modelling."""
