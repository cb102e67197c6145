"""Credit default workload: applications and their credit history to one
feature row per application, k-fold models and blends."""
