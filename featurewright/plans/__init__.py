"""Complete jobs, one module per workload."""
