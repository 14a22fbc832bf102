"""Column-level building blocks: tokenizers, exact money and temperature arithmetic,
access-log and adjacency-line parsing.  All are JVM-side expressions."""
