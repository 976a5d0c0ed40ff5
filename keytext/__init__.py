"""keytext: keyword, key-phrase, topic and key-sentence extraction on Spark.

The package is a set of plain functions from DataFrame to DataFrame:

- ``keytext.sources``   readers and writers (Parquet tables, JSON lines, text shards)
- ``keytext.functions`` column expressions shared by the operators
- ``keytext.operators`` the corpus operators (RAKE, TF-IDF, LDA, TextRank, counts)
- ``keytext.plans``     whole jobs over a folder of tables, one function per job
- ``keytext.streaming`` Structured Streaming versions of the ingest and scoring jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
