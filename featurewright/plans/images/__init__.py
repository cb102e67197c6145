"""Food-image workload: image scans, preparation, classifiers on image or
embedding features, top-k outputs and their metrics."""
