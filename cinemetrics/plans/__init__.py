"""Ready-made jobs: each takes a session and a data folder and returns a DataFrame.

The folder holds the landed tables as ``<name>.parquet``: ``film_lines``,
``rating_lines``, ``tag_vocab`` and ``published_counts``.
"""
