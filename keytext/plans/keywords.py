"""TF-IDF and vocabulary jobs over the article table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytext.operators import related, terms
from keytext.operators.articles import by_row, keyword_corpus
from keytext.plans.common import articles
from keytext.workspace import fresh_dir

# The shared corpus and vocabulary definition, as DuckDB SQL over the same tables.
_CORPUS_SQL = """
corpus AS (SELECT row_number() OVER () AS rid, id, title, source, published_at,
                  coalesce(words, []::VARCHAR[]) AS words
           FROM articles WHERE content IS NOT NULL AND content <> ''),
tf AS (SELECT rid, any_value(id) AS id, w AS term, count(*) AS tf
       FROM (SELECT rid, id, unnest(words) AS w FROM corpus) GROUP BY rid, w),
stats AS (SELECT term, sum(tf) AS term_count, count(*) AS doc_freq FROM tf GROUP BY term),
vocab AS (SELECT (row_number() OVER (ORDER BY term_count DESC, term) - 1)::INTEGER AS term_id,
                 term, term_count::BIGINT AS term_count, doc_freq::BIGINT AS doc_freq
          FROM stats WHERE doc_freq >= 4 ORDER BY term_count DESC, term LIMIT 262144),
m AS (SELECT count(*) AS m FROM corpus),
weights AS (SELECT tf.rid, tf.id, tf.term, tf.tf,
                   tf.tf * ln((m.m + 1) / (vocab.doc_freq + 1)) AS weight
            FROM tf JOIN vocab USING (term) CROSS JOIN m)
"""

BUILD_VOCABULARY_SQL = "WITH " + _CORPUS_SQL + "SELECT * FROM vocab"

ARTICLE_TERM_COUNTS_SQL = "WITH " + _CORPUS_SQL + "SELECT id, term, tf::BIGINT AS tf FROM tf JOIN vocab USING (term)"

INVERSE_DOC_FREQ_SQL = (
    "WITH " + _CORPUS_SQL + "SELECT term, doc_freq, ln((m.m + 1) / (doc_freq + 1)) AS idf FROM vocab CROSS JOIN m"
)

TFIDF_WEIGHTS_SQL = "WITH " + _CORPUS_SQL + "SELECT id, term, tf::BIGINT AS tf, weight FROM weights"

CORPUS_STATS_SQL = (
    "WITH "
    + _CORPUS_SQL
    + """SELECT (SELECT m FROM m)::BIGINT AS n_docs, (SELECT count(*) FROM vocab)::BIGINT AS vocab_size,
       (SELECT count(*) FROM tf JOIN vocab USING (term))::BIGINT AS n_nonzero"""
)

# Weights compared at 10 significant digits, as the Spark side ranks them.
_SIG10 = """CASE WHEN {x} = 0 THEN {x} ELSE round({x}, (9 - floor(log10(abs({x}))))::INTEGER) END"""

TFIDF_KEYWORD_JOB_SQL = (
    "WITH "
    + _CORPUS_SQL
    + """, ranked AS (SELECT rid, id, term, weight,
       row_number() OVER (PARTITION BY rid ORDER BY """
    + _SIG10.format(x="weight")
    + """ DESC, term) AS rank FROM weights)
SELECT r.id, c.title, r.rank::INTEGER AS rank, r.term, r.weight
FROM ranked r JOIN corpus c USING (rid) WHERE r.rank <= 10"""
)

_KEYWORDS_SQL = (
    """, ranked AS (SELECT rid, id, term, weight,
       row_number() OVER (PARTITION BY rid ORDER BY """
    + _SIG10.format(x="weight")
    + """ DESC, term) AS rank FROM weights),
keywords AS (SELECT r.id, c.title, r.rank::INTEGER AS rank, r.term, r.weight
             FROM ranked r JOIN corpus c USING (rid) WHERE r.rank <= 10)
"""
)

TFIDF_KEYWORDS_TEN_ARTICLES_SQL = (
    "WITH "
    + _CORPUS_SQL
    + _KEYWORDS_SQL
    + """SELECT * FROM keywords
WHERE id IN (SELECT DISTINCT id FROM corpus WHERE id IS NOT NULL ORDER BY id LIMIT 10)"""
)

KEYWORD_ARTICLE_INDEX_SQL = (
    "WITH "
    + _CORPUS_SQL
    + _KEYWORDS_SQL
    + """SELECT term, count(DISTINCT id)::BIGINT AS n_articles, list(DISTINCT id ORDER BY id) AS ids
FROM keywords WHERE id IS NOT NULL GROUP BY term"""
)

RELATED_ARTICLES_SQL = (
    "WITH "
    + _CORPUS_SQL
    + _KEYWORDS_SQL
    + """, telling AS (SELECT DISTINCT id, term, ln((m.m + 1) / (doc_freq + 1)) AS idf
             FROM keywords JOIN vocab USING (term) CROSS JOIN m WHERE id IS NOT NULL),
pairs AS (SELECT a.id, b.id AS related_id, sum(a.idf ORDER BY a.term) AS score
          FROM telling a JOIN telling b ON a.term = b.term AND a.id <> b.id
          GROUP BY a.id, b.id HAVING sum(a.idf) > 0),
related AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY """
    + _SIG10.format(x="score")
    + """ DESC, related_id) AS rank FROM pairs)
SELECT id, rank::INTEGER AS rank, related_id, score FROM related WHERE rank <= 10"""
)

SOURCE_KEYWORDS_SQL = (
    "WITH "
    + _CORPUS_SQL
    + """, totals AS (SELECT c.source, w.term, sum(w.weight) AS total_weight
            FROM weights w JOIN corpus c USING (rid) GROUP BY c.source, w.term HAVING sum(w.weight) > 0),
ranked AS (SELECT *, row_number() OVER (PARTITION BY source ORDER BY """
    + _SIG10.format(x="total_weight")
    + """ DESC, term) AS rank FROM totals)
SELECT source, rank::INTEGER AS rank, term, total_weight FROM ranked WHERE rank <= 20"""
)

DAILY_TERM_TRENDS_SQL = (
    "WITH "
    + _CORPUS_SQL
    + """, per_day AS (SELECT CAST(timezone('UTC', c.published_at) AS DATE) AS day, t.term, count(*) AS n_docs
             FROM tf t JOIN vocab USING (term) JOIN corpus c USING (rid)
             WHERE c.published_at IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY n_docs DESC, term) AS rank FROM per_day)
SELECT day, rank::INTEGER AS rank, term, n_docs::BIGINT AS n_docs FROM ranked WHERE rank <= 20"""
)

RISING_TERMS_SQL = (
    "WITH "
    + _CORPUS_SQL
    + """, published AS (SELECT rid, CAST(timezone('UTC', published_at) AS DATE) AS day
                FROM corpus WHERE published_at IS NOT NULL),
sizes AS (SELECT day, count(*) AS size FROM published GROUP BY day),
per_day AS (SELECT day, term, count(*) AS n_docs FROM tf JOIN vocab USING (term) JOIN published USING (rid) GROUP BY ALL),
scored AS (
  SELECT d.day, d.term, d.n_docs, s.size
           * (SELECT coalesce(sum(b.n_docs), 0) FROM per_day b WHERE b.term = d.term AND b.day BETWEEN d.day - 7 AND d.day - 1)
           / (SELECT sum(b.size) FROM sizes b WHERE b.day BETWEEN d.day - 7 AND d.day - 1) AS expected
  FROM per_day d JOIN sizes s USING (day)),
lifted AS (SELECT *, (n_docs + 1) / (expected + 1) AS lift FROM scored WHERE expected IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY """
    + _SIG10.format(x="lift")
    + """ DESC, term) AS rank FROM lifted WHERE """
    + _SIG10.format(x="lift")
    + """ > 1)
SELECT day, rank::INTEGER AS rank, term, n_docs::BIGINT AS n_docs, expected, lift FROM ranked WHERE rank <= 20"""
)

SAVED_TFIDF_MODEL_JOB_SQL = (
    """
WITH corpus AS MATERIALIZED (SELECT row_number() OVER () AS rid, shard, id, title, coalesce(words, []::VARCHAR[]) AS words
                FROM articles WHERE content IS NOT NULL AND content <> ''),
tf AS (SELECT rid, shard, w AS term, count(*) AS tf FROM (SELECT rid, shard, unnest(words) AS w FROM corpus) GROUP BY ALL),
model AS (SELECT term, ln(((SELECT count(*) FROM corpus WHERE shard = 0) + 1) / (count(*) + 1)) AS idf
          FROM tf WHERE shard = 0 GROUP BY term HAVING count(*) >= 4 ORDER BY sum(tf) DESC, term LIMIT 262144),
weights AS (SELECT rid, term, tf * idf AS weight FROM tf JOIN model USING (term) WHERE shard <> 0),
ranked AS (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY """
    + _SIG10.format(x="weight")
    + """ DESC, term) AS rank FROM weights)
SELECT shard, id, title, rank::INTEGER AS rank, term, weight FROM ranked JOIN corpus USING (rid) WHERE rank <= 10"""
)


def _row_terms(corpus: DataFrame, keep: Iterable[str] = ("id",)) -> DataFrame:
    """Term counts of every row. Token lists are partitioned by row once, before they are
    exploded, so neither the counts nor a later ranking within rows shuffles terms."""
    return terms.term_frequencies(by_row(corpus), keep=keep)


def fitted_weights(corpus: DataFrame, keep: Iterable[str] = ("id",)):
    """Fit vocabulary and IDF on the whole corpus: ``(tf, vocab, idf, weights)``."""
    tf = _row_terms(corpus, keep)
    vocab = terms.build_vocabulary(tf)
    idf = terms.inverse_doc_freq(vocab, tf)
    return tf, vocab, idf, terms.tfidf_weights(tf, idf)


def _corpus(spark: SparkSession, tables_dir: str, extra: Iterable[str] = ()) -> DataFrame:
    """Usable rows without their text, keyed; every branch reads only the columns it needs."""
    return keyword_corpus(articles(spark, tables_dir), extra).drop("content")


def build_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms in at least four usable rows, most frequent first, with counts."""
    tf = _row_terms(_corpus(spark, tables_dir), keep=())
    return terms.build_vocabulary(tf)


def article_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw counts of vocabulary terms in each usable row."""
    tf = _row_terms(_corpus(spark, tables_dir))
    return terms.term_counts(tf, terms.build_vocabulary(tf)).select("id", "term", "tf")


def inverse_doc_freq(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smoothed inverse document frequency of every vocabulary term."""
    tf = _row_terms(_corpus(spark, tables_dir), keep=())
    return terms.inverse_doc_freq(terms.build_vocabulary(tf), tf)


def tfidf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """tf * idf of every vocabulary term in every usable row."""
    _, _, _, weights = fitted_weights(_corpus(spark, tables_dir))
    return weights.select("id", "term", "tf", "weight")


def corpus_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable rows, vocabulary size and row-term pairs."""
    tf = _row_terms(_corpus(spark, tables_dir), keep=())
    return terms.corpus_stats(tf, terms.build_vocabulary(tf))


def _keyword_rows(spark: SparkSession, tables_dir: str, keep: Iterable[str] = ("id",)) -> DataFrame:
    _, _, _, weights = fitted_weights(_corpus(spark, tables_dir), keep)
    return terms.tfidf_keywords(weights, k=10)


def tfidf_keyword_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each usable row's ten heaviest terms, with its own title."""
    return _keyword_rows(spark, tables_dir, keep=("id", "title")).select(
        "id", "title", F.col("rank").cast("int"), "term", "weight"
    )


def tfidf_keywords_ten_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyword lists of the rows with the ten smallest ids, from a whole-corpus fit."""
    corpus = _corpus(spark, tables_dir)
    tf, _, idf, _ = fitted_weights(corpus, keep=("id", "title"))
    first_ids = corpus.where(F.col("id").isNotNull()).select("id").distinct().orderBy("id").limit(10)
    shown = terms.tfidf_weights(tf.join(F.broadcast(first_ids), "id", "left_semi"), idf)
    return terms.tfidf_keywords(shown, k=10).select("id", "title", F.col("rank").cast("int"), "term", "weight")


def keyword_article_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each keyword with the ids of the articles listing it."""
    return terms.keyword_article_index(_keyword_rows(spark, tables_dir))


def related_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each article id, the ten others that share its most telling keywords."""
    return related.related_articles(_keyword_rows(spark, tables_dir).select("id", "term", "idf"))


def source_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty heaviest terms of each outlet, summing weights over its rows."""
    _, _, _, weights = fitted_weights(_corpus(spark, tables_dir, ["source"]), keep=("source",))
    return terms.group_keywords(weights, "source", k=20)


def daily_term_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC publication day, the twenty vocabulary terms in the most rows."""
    corpus = _corpus(spark, tables_dir, ["published_at"])
    tf = _row_terms(corpus, keep=("published_at",))
    return terms.daily_term_trends(tf, terms.build_vocabulary(tf), k=20)


def rising_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per publication day, the terms in unusually many rows compared with the week before."""
    tf = _row_terms(_corpus(spark, tables_dir, ["published_at"]), keep=("published_at",))
    return terms.rising_terms(tf, terms.build_vocabulary(tf))


def save_tfidf_model(corpus: DataFrame, path: str) -> None:
    """Fit vocabulary and IDF on keyed rows and store them at ``path``, in place of any earlier model."""
    tf = _row_terms(corpus, keep=())
    terms.inverse_doc_freq(terms.build_vocabulary(tf), tf).write.mode("overwrite").parquet(path)


def keywords_by_model(corpus: DataFrame, path: str, keep: Iterable[str] = ("id", "title"), k: int = 10) -> DataFrame:
    """Each row's ``k`` heaviest terms by a stored model; no other row has a say in them."""
    model = corpus.sparkSession.read.parquet(path)
    weights = terms.tfidf_weights(_row_terms(corpus, keep), model)
    return terms.tfidf_keywords(weights, k).select(*keep, F.col("rank").cast("int"), "term", "weight")


def saved_tfidf_model_job(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit a model on shard 0, store it, and find the keywords of all other shards with it."""
    corpus = _corpus(spark, tables_dir, ["shard"])
    path = model_path or fresh_dir(spark, "tfidf-model")
    save_tfidf_model(corpus.where("shard = 0"), path)
    return keywords_by_model(corpus.where("shard <> 0"), path, keep=("shard", "id", "title"))
