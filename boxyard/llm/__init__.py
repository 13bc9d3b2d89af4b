"""Training-data preparation: filters, deduplication, tokenization, archives and search over documents."""
