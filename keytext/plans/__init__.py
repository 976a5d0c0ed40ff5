"""Whole jobs over a folder of corpus tables.

Every function takes ``(spark, tables_dir)``, reads the Parquet tables it needs
from that folder (``articles``, ``sentence_articles``, ``corpus_lines``,
``stop_words``) and returns a DataFrame. Jobs that write files write them into a
fresh folder under the session's ``spark.checkpoint.dir``.
"""
