"""Preparing text corpora for language-model training: filters, near-duplicate removal, source
mixing, tokenising and vector search, each as Spark jobs over whole tables."""
