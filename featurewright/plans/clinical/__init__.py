"""Clinical variant workload: variants joined to article text, TF-IDF and a
nine-class linear SVM."""
