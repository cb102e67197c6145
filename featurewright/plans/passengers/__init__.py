"""Passenger survival workload: string, imputation and binning features and a
comparison of classifiers by repeated holdouts."""
