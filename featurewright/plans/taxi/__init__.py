"""Taxi trip-duration workload: geographic, calendar, cluster and group-speed
features and a boosted-tree regression on the log duration."""
