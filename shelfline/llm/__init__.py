"""Training-corpus operators: deduplication, extraction, classification, mixing and packing of documents."""
