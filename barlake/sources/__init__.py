"""Data sources and storage: input directories, wide-format responses and persisted tables."""
