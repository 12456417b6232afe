"""cellforge: forum-post analytics on Spark.

Reads and updates versioned wide-column cell tables, annotates posts with
linguistic and entity layers, matches document sets by TF-IDF similarity,
embeds and clusters posts, trains linear relation classifiers and builds
grade-distribution reports. Every job is a DataFrame plan; Python only ever
sees bounded results (model parameters, counts) or Arrow batches.
"""

__version__ = "0.1.0"
