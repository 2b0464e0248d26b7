"""Operators for preparing language-model training corpora: scoring, filtering, deduplication,
mixing and sharding of document tables, each a set of Spark jobs over whole tables."""
