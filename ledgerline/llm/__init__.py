"""Preparation of training data for language models: quality rules,
deduplication, mixing, sharding, packing, token counts, secret scans,
resampling and vector search, each as Spark jobs over tables of documents."""
