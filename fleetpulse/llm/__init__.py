"""Preparing training text for language models: filtering, deduplication, mixing,
tokenizing and archiving, as Spark jobs over documents, vectors and web pages."""
