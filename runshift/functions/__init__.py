"""Column expressions: paths, names, references, digests and JSON documents."""
