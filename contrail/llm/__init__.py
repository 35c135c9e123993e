"""Preparing text for language-model training: cleaning, scoring, de-duplication,
tokenising, packing and search over a document corpus, as Spark jobs."""
