"""Product and trend reports over the clean corpus and the prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.scoring import utc, utc_date
from ..functions.text import DASHBOARD_ASPECTS, SENTIMENTS
from ..operators.features import ngrams_of, word_tokens
from ..session import ensure_utc
from ..sources.tables import read_table
from .common import clean_corpus, prediction_log, review_documents
from .ingest import CLEAN_REVIEWS_SQL, PARSE_REVIEW_LINES_SQL, REVIEW_TERM_COUNTS_SQL, stored_profile


def product_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product (asin): clean reviews, mean rating, sentiment counts and share of verified purchases.

    Clean reviews meet their parsed records on the unique line id, so the
    join never skews; the per-product aggregate is combined map-side, so a
    product holding a large share of all reviews stays cheap.
    """
    clean = clean_corpus(spark, data_dir)
    meta = review_documents(spark, data_dir).where(F.col("json_status") == "ok").select(
        F.col("line_id").alias("review_id"), "asin", "verified"
    )
    rows = clean.join(meta, "review_id")
    return rows.groupBy("asin").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("overall").alias("mean_rating"),
        *[F.count_if(F.col("sentiment") == s).alias(s) for s in SENTIMENTS],
        F.try_divide(F.count_if(F.col("verified")), F.count(F.col("verified"))).alias("verified_share"),
    )


def aspect_sentiment_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trend of logged predictions per known aspect and sentiment (exact strings), zero-filled per day."""
    ensure_utc(spark)
    log = prediction_log(spark, data_dir)
    counts = log.groupBy(utc_date("timestamp").alias("log_date")).agg(
        *[
            F.count_if((F.col("aspect") == a) & (F.col("predicted") == s)).alias(f"{a}|{s}")
            for a in DASHBOARD_ASPECTS
            for s in SENTIMENTS
        ]
    )
    rows = [
        F.struct(F.lit(a).alias("aspect"), *[F.col(f"`{a}|{s}`").cast("bigint").alias(s) for s in SENTIMENTS])
        for a in DASHBOARD_ASPECTS
    ]
    return counts.select("log_date", F.inline(F.array(*rows)))


def product_aspect_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, aspect and week: the share of negative reviews, and whether it is above that of all earlier weeks.

    Reviews without a product or a time don't count.  The running totals are
    kept per product and aspect over weekly counts, so their size is that of
    the calendar, however many reviews a product has.
    """
    ensure_utc(spark)
    meta = review_documents(spark, data_dir).where((F.col("json_status") == "ok") & F.col("asin").isNotNull() & F.col("review_time").isNotNull())
    week = F.to_date(F.date_trunc("week", utc("review_time"))).alias("week")
    rows = clean_corpus(spark, data_dir).select("review_id", "aspect", "sentiment").join(
        meta.select(F.col("line_id").alias("review_id"), "asin", week), "review_id"
    )
    weekly = rows.groupBy("asin", "aspect", "week").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(F.col("sentiment") == "negative").alias("negative")
    )
    earlier = Window.partitionBy("asin", "aspect").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    share = weekly.withColumn("negative_share", F.col("negative") / F.col("reviews")).withColumn(
        "earlier_share", F.sum("negative").over(earlier) / F.sum("reviews").over(earlier)
    )
    return share.withColumn("worse", F.col("negative_share") > F.col("earlier_share"))


def complaint_terms(reviews: DataFrame, k: int = 10) -> DataFrame:
    """Per product the ``k`` terms that set its negative reviews apart, by the log-likelihood ratio of term and sentiment.

    ``reviews`` has asin, sentiment and text.  A review counts once per term, and only terms in a larger share of the
    negative reviews than of the others are ranked, ties by term.  Counts are combined before they are shuffled.  The
    terms of a product are dealt over all tasks before ranking, so each task passes on at most ``k`` of them, also for
    a product with a large share of all reviews.
    """
    negative = F.col("sentiment") == "negative"
    totals = reviews.groupBy("asin").agg(F.count_if(negative).alias("_n"), F.count_if(~negative).alias("_m"))
    tokens = reviews.select("asin", "sentiment", word_tokens("text").alias("_tokens"))
    counts = (
        tokens.select("asin", "sentiment", F.explode(F.array_distinct(ngrams_of("_tokens"))).alias("term"))
        .groupBy("asin", "term")
        .agg(F.count_if(negative).alias("negative"), F.count_if(~negative).alias("other"))
    )
    a, b, n, m = (F.col(c) for c in ("negative", "other", "_n", "_m"))

    def part(observed, row, column):
        return F.when(observed > 0, observed * F.ln(observed * (n + m) / (row * column))).otherwise(F.lit(0.0))

    ratio = part(a, a + b, n) + part(b, a + b, m) + part(n - a, n + m - a - b, n) + part(m - b, n + m - a - b, m)
    telling = counts.join(totals.where((n > 0) & (m > 0)), "asin").where(a * m > b * n)
    scored = telling.select("asin", "term", "negative", "other", F.round(2 * ratio, 6).alias("score")).repartition("asin", "term")
    best = Window.partitionBy("asin").orderBy(F.desc("score"), "term")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("asin", "rank", "term", "negative", "other", "score")


def product_complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """What customers complain about: per product the ten words or word pairs typical of its negative reviews."""
    docs = review_documents(spark, data_dir).where((F.col("json_status") == "ok") & F.col("asin").isNotNull())
    clean = clean_corpus(spark, data_dir).select("review_id", "sentiment", "text")
    return complaint_terms(clean.join(docs.select(F.col("line_id").alias("review_id"), "asin"), "review_id"))


def daily_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kullback-Leibler divergence of each day's predicted sentiments and requested aspects from the corpus profile.

    Values that the profile doesn't know are left out of the day's shares; a
    day without any other value has no divergence.
    """
    ensure_utc(spark)
    both = F.array(
        F.struct(F.lit("sentiment").alias("kind"), F.col("predicted").alias("value")),
        F.struct(F.lit("aspect").alias("kind"), F.col("aspect").alias("value")),
    )
    counts = prediction_log(spark, data_dir).select(utc_date("timestamp").alias("log_date"), F.inline(both))
    counts = counts.groupBy("log_date", "kind", "value").agg(F.count(F.lit(1)).alias("n"))
    profile = stored_profile(spark, data_dir)
    shares = [profile.select(F.lit(kind).alias("kind"), F.explode(f"{kind}_dist").alias("value", "share")) for kind in ("sentiment", "aspect")]
    # one row per sentiment and per aspect of the lexicon
    known = counts.join(F.broadcast(shares[0].unionByName(shares[1])), ["kind", "value"], "left")

    def divergence(kind: str):
        n = F.when((F.col("kind") == kind) & F.col("share").isNotNull(), F.col("n"))
        total = F.sum(n)
        return (F.sum(n * F.ln(n / F.col("share"))) / total - F.ln(total)).alias(f"{kind}_divergence")

    rows = F.sum(F.when(F.col("kind") == "sentiment", F.col("n"))).alias("rows")
    return known.groupBy("log_date").agg(rows, divergence("sentiment"), divergence("aspect"))


# Reference SQL (DuckDB dialect, one view per table).

PRODUCT_ASPECT_TREND_SQL = (
    "WITH clean AS ("
    + CLEAN_REVIEWS_SQL
    + "), meta AS ("
    + PARSE_REVIEW_LINES_SQL
    + """),
weekly AS (
  SELECT m.asin, c.aspect, CAST(date_trunc('week', m.review_time) AS DATE) AS week, count(*) AS reviews,
         count(*) FILTER (WHERE c.sentiment = 'negative') AS negative
  FROM clean c JOIN meta m ON c.review_id = m.line_id WHERE m.asin IS NOT NULL AND m.review_time IS NOT NULL GROUP BY ALL),
shares AS (
  SELECT *, negative / reviews AS negative_share, sum(negative) OVER earlier / sum(reviews) OVER earlier AS earlier_share
  FROM weekly WINDOW earlier AS (PARTITION BY asin, aspect ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT *, negative_share > earlier_share AS worse FROM shares
"""
)

PRODUCT_COMPLAINT_TERMS_SQL = (
    "WITH clean AS ("
    + CLEAN_REVIEWS_SQL
    + "), meta AS ("
    + PARSE_REVIEW_LINES_SQL
    + "), terms AS ("
    + REVIEW_TERM_COUNTS_SQL
    + """),
r AS (SELECT c.review_id, m.asin, c.sentiment = 'negative' AS neg FROM clean c JOIN meta m ON c.review_id = m.line_id
      WHERE m.asin IS NOT NULL),
total AS (SELECT asin, count(*) FILTER (WHERE neg) AS n, count(*) FILTER (WHERE NOT neg) AS m FROM r GROUP BY asin),
cell AS (
  SELECT asin, term, n, m, count(*) FILTER (WHERE neg) AS a, count(*) FILTER (WHERE NOT neg) AS b
  FROM r JOIN terms USING (review_id) JOIN total USING (asin) GROUP BY asin, term, n, m),
o AS (
  SELECT asin, term, a, b, unnest([a, b, n - a, m - b]) AS observed,
         unnest([(a + b) * n, (a + b) * m, (n + m - a - b) * n, (n + m - a - b) * m]) / (n + m) AS expected
  FROM cell WHERE n > 0 AND m > 0 AND a / n > b / m),
s AS (SELECT asin, term, a, b, round(2 * sum(observed * ln(observed / expected)) FILTER (WHERE observed > 0), 6) AS score
      FROM o GROUP BY asin, term, a, b)
SELECT asin, CAST(row_number() OVER (PARTITION BY asin ORDER BY score DESC, term) AS INTEGER) AS rank, term, a AS negative,
       b AS other, score
FROM s QUALIFY rank <= 10
"""
)

DAILY_DISTRIBUTION_DRIFT_SQL = (
    "WITH clean AS ("
    + CLEAN_REVIEWS_SQL
    + """),
share AS (
  SELECT 'sentiment' AS kind, sentiment AS value, count(*) / (SELECT count(*) FROM clean) AS q FROM clean GROUP BY sentiment
  UNION ALL SELECT 'aspect', aspect, count(*) / (SELECT count(*) FROM clean) FROM clean GROUP BY aspect),
logged AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS log_date, 'sentiment' AS kind, predicted AS value FROM prediction_log
  UNION ALL SELECT CAST(timezone('UTC', "timestamp") AS DATE), 'aspect', aspect FROM prediction_log),
day AS (
  SELECT log_date, kind, value, q, count(*) / sum(count(*)) OVER (PARTITION BY log_date, kind) AS p
  FROM logged JOIN share USING (kind, value) GROUP BY log_date, kind, value, q)
SELECT l.log_date, count(*) AS rows,
       (SELECT sum(p * ln(p / q)) FROM day d WHERE d.log_date = l.log_date AND d.kind = 'sentiment') AS sentiment_divergence,
       (SELECT sum(p * ln(p / q)) FROM day d WHERE d.log_date = l.log_date AND d.kind = 'aspect') AS aspect_divergence
FROM logged l WHERE l.kind = 'sentiment' GROUP BY l.log_date
"""
)

ASPECT_SENTIMENT_DAILY_SQL = """
WITH d AS (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS log_date, aspect, predicted FROM prediction_log),
days AS (SELECT DISTINCT log_date FROM d),
a(aspect) AS (VALUES ('price'), ('quality'), ('delivery'), ('service'), ('general'))
SELECT days.log_date, a.aspect,
       count(d.predicted) FILTER (WHERE d.predicted = 'positive') AS positive,
       count(d.predicted) FILTER (WHERE d.predicted = 'neutral') AS neutral,
       count(d.predicted) FILTER (WHERE d.predicted = 'negative') AS negative
FROM days CROSS JOIN a LEFT JOIN d ON d.log_date = days.log_date AND d.aspect = a.aspect
GROUP BY days.log_date, a.aspect
"""

PRODUCT_SENTIMENT_SUMMARY_SQL = (
    "WITH clean AS ("
    + CLEAN_REVIEWS_SQL
    + """),
meta AS (
  SELECT line_id,
         CASE WHEN json_type(line::JSON, '$.asin') = 'VARCHAR' THEN json_extract_string(line::JSON, '$.asin') END AS asin,
         CASE WHEN json_type(line::JSON, '$.verified') = 'BOOLEAN' THEN json_extract(line::JSON, '$.verified')::BOOLEAN END
           AS verified
  FROM review_lines WHERE line_id IN (SELECT review_id FROM clean))
SELECT m.asin, count(*) AS reviews, avg(c.overall) AS mean_rating,
       count(*) FILTER (WHERE c.sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE c.sentiment = 'neutral') AS neutral,
       count(*) FILTER (WHERE c.sentiment = 'negative') AS negative,
       count(*) FILTER (WHERE m.verified)::DOUBLE / nullif(count(m.verified), 0) AS verified_share
FROM clean c JOIN meta m ON m.line_id = c.review_id
GROUP BY m.asin
"""
)


def late_review_report(spark: SparkSession, data_dir: str, days: int = 365) -> DataFrame:
    """Per landed archive: clean reviews, how many were written more than ``days`` before they landed,
    their share, reviews without a review time, and the earliest review time.

    Clean reviews meet their records and raw lines on the unique line id; the
    per-archive aggregate is combined map-side.
    """
    clean = clean_corpus(spark, data_dir).select("review_id")
    times = review_documents(spark, data_dir).where(F.col("json_status") == "ok").select(F.col("line_id").alias("review_id"), "review_time")
    landed = read_table(spark, data_dir, "review_lines").select(
        F.col("line_id").alias("review_id"), "archive", "landed_at"
    )
    rows = clean.join(times, "review_id").join(landed, "review_id")
    late = F.col("review_time") < F.col("landed_at") - F.expr(f"INTERVAL {int(days)} DAYS")
    return rows.groupBy("archive").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(late).alias("late_reviews"),
        (F.count_if(late) / F.count(F.lit(1))).alias("late_share"),
        F.count_if(F.col("review_time").isNull()).alias("undated_reviews"),
        F.min("review_time").alias("earliest_review_time"),
    )

LATE_REVIEW_REPORT_SQL = (
    "WITH clean AS ("
    + CLEAN_REVIEWS_SQL
    + "), p AS ("
    + PARSE_REVIEW_LINES_SQL
    + """)
SELECT r.archive, count(*) AS reviews,
       count(*) FILTER (WHERE p.review_time < timezone('UTC', r.landed_at) - INTERVAL 365 DAYS) AS late_reviews,
       count(*) FILTER (WHERE p.review_time < timezone('UTC', r.landed_at) - INTERVAL 365 DAYS)::DOUBLE / count(*)
         AS late_share,
       count(*) FILTER (WHERE p.review_time IS NULL) AS undated_reviews,
       min(p.review_time) AS earliest_review_time
FROM clean c JOIN p ON p.line_id = c.review_id JOIN review_lines r ON r.line_id = c.review_id
GROUP BY r.archive
"""
)
