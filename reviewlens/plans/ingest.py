"""Ingest jobs: raw review lines to the clean table, its profile, quality reports and training sets.

Each job takes a folder of landed tables and returns its result as a
DataFrame.  Jobs that the pipeline persists (the clean table, the profile,
the quarantine, the training split and the CSV export) write to the shared
work folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import code_points
from ..operators import cleaning, profile, sampling
from ..session import work_path
from ..sources.files import (
    append_run_log,
    read_profile,
    read_reviews_csv,
    write_profile,
    write_reviews_csv,
    write_table,
)
from ..sources.review_json import RECORD_COLUMNS
from ..sources.tables import read_table, table_path
from .common import clean_corpus, cut_lineage, derive_clean_corpus, is_fresh, materialize, review_documents, texts_of

CLEAN_COLUMNS = ["review_id", "overall", "sentiment", "aspect", "text"]


def parse_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed review records, one per raw line that is exactly one JSON object."""
    docs = review_documents(spark, data_dir)
    return docs.where(F.col("json_status") == "ok").select(*RECORD_COLUMNS)


def review_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean review table from the raw lines, replace the stored one, log row counts and store the profile."""
    clean = derive_clean_corpus(spark, data_dir)
    path = work_path(spark, data_dir, "clean_reviews")
    write_table(clean.select(*CLEAN_COLUMNS), path)
    stored = spark.read.parquet(path)
    raw = read_table(spark, data_dir, "review_lines").count()
    append_run_log(
        spark, work_path(spark, data_dir, "run_log"), "review_ingest", {"raw_lines": raw, "clean": stored.count()}
    )
    write_profile(profile.corpus_profile(stored), work_path(spark, data_dir, "corpus_profile"))
    return stored


def reject_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every raw line that yields no clean review, with the first rule it fails."""
    needed = ("line_id", "json_status", "text_is_string", "overall_present", "review_text", "overall")
    docs = cut_lineage(spark, review_documents(spark, data_dir).select(*needed))
    rejects = cleaning.reject_reasons(docs)
    path = work_path(spark, data_dir, "quarantine", "review_lines")
    write_table(rejects, path)
    return spark.read.parquet(path)


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts that reach deduplication more than once, which copy wins and whether ratings disagree."""
    return cleaning.conflicting_duplicates(review_documents(spark, data_dir))


def clean_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reviews per integer rating, including ratings outside one to five."""
    return cleaning.clean_rating_counts(clean_corpus(spark, data_dir))


def corpus_aspect_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five aspects by three sentiments over the whole clean corpus, zero-filled."""
    return cleaning.aspect_sentiment_counts(clean_corpus(spark, data_dir))


def export_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean table as headered CSV, replacing earlier output, and read it back."""
    path = work_path(spark, data_dir, "exports", "clean_reviews_csv")
    write_reviews_csv(clean_corpus(spark, data_dir), path)
    return read_reviews_csv(spark, path).select(*CLEAN_COLUMNS)


def corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the clean corpus, store it as one JSON document and return the stored profile."""
    path = work_path(spark, data_dir, "corpus_profile")
    write_profile(profile.corpus_profile(clean_corpus(spark, data_dir)), path)
    return read_profile(spark, path)


def stored_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored corpus profile, built first when it has not been stored yet."""
    path = work_path(spark, data_dir, "corpus_profile")
    if is_fresh(spark, path, [table_path(data_dir, "review_lines")]):
        return read_profile(spark, path)
    return corpus_profile(spark, data_dir)


def approx_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length profile with a sketch-based 95th percentile (rank error well under 1%)."""
    return profile.approx_length_profile(clean_corpus(spark, data_dir))


def sample_clean_reviews(spark: SparkSession, data_dir: str, n: int = 50000, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) clean reviews, seeded and uniform, the same under any partitioning.

    The sample is drawn from identifiers alone; only its own texts are fetched.
    """
    clean = clean_corpus(spark, data_dir)
    sampled = sampling.sample_exact(cut_lineage(spark, clean.select("review_id")), "review_id", n, seed)
    return clean.join(sampled, "review_id", "left_semi").select(*CLEAN_COLUMNS)


def text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """review_id, sentiment and text length of every clean review, kept for several passes."""
    return cut_lineage(spark, clean_corpus(spark, data_dir).select("review_id", "sentiment", code_points("text").alias("length")))


def training_split(
    spark: SparkSession,
    data_dir: str,
    n: int = 50000,
    seed: int = 42,
    test_fraction: float = 0.2,
    min_length: int = 10,
    reviews: DataFrame | None = None,
) -> DataFrame:
    """The modelling set: eligible clean reviews, an exact seeded sample, a stratified train/test split.

    Sample and split are decided on identifiers and labels; only the texts of
    the sample are fetched.  Writes the split partitioned by ``split``
    (replacing earlier sets) and logs the train and test row counts.
    ``reviews`` are the clean reviews' ``text_lengths``, if the caller has them.
    """
    if reviews is None:
        reviews = text_lengths(spark, data_dir)
    eligible = reviews.where(F.col("length") > min_length).select("review_id", "sentiment")
    sampled = sampling.sample_exact(eligible, "review_id", n, seed)
    split = sampling.stratified_split(sampled, "review_id", "sentiment", test_fraction, seed)
    split = texts_of(spark, data_dir, split).join(split, "review_id")
    stored = materialize(spark, split, data_dir, "training_split", partition_by="split")
    counts = {r[0]: r[1] for r in stored.groupBy("split").count().collect()}
    append_run_log(
        spark,
        work_path(spark, data_dir, "run_log"),
        "training_split",
        {"train": counts.get("train", 0), "test": counts.get("test", 0)},
    )
    return stored.select("review_id", "text", "sentiment", "split")


def stored_training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored training split, built first when missing."""
    path = work_path(spark, data_dir, "training_split")
    if is_fresh(spark, path, [table_path(data_dir, "review_lines")]):
        return spark.read.parquet(path).select("review_id", "text", "sentiment", "split")
    return training_split(spark, data_dir)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced weights of the train rows: total / (classes * class count)."""
    from ..operators.features import balanced_class_weights

    train = stored_training_split(spark, data_dir).where(F.col("split") == "train")
    return balanced_class_weights(train, "sentiment")


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts from raw lines to the train and test sets."""
    records = review_documents(spark, data_dir).where(F.col("json_status") == "ok").count()
    reviews = text_lengths(spark, data_dir)
    clean = reviews.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("length") > 10).alias("eligible")).first()
    split = training_split(spark, data_dir, reviews=reviews)
    split_counts = {r[0]: r[1] for r in split.groupBy("split").count().collect()}
    counts = [
        ("raw_lines", read_table(spark, data_dir, "review_lines").count()),
        ("records", records),
        ("clean", clean["rows"]),
        ("eligible", clean["eligible"]),
        ("train", split_counts.get("train", 0)),
        ("test", split_counts.get("test", 0)),
    ]
    return spark.createDataFrame(counts, "stage STRING, rows BIGINT")


# Reference SQL (DuckDB dialect, one view per table) for the ingest rules.

CLEAN_REVIEWS_SQL = r"""
WITH raw AS (
  SELECT line_id, line FROM review_lines
),
typed AS (
  SELECT line_id, line,
         json_valid(line) AND json_type(line::JSON) = 'OBJECT' AS is_obj,
         json_type(line::JSON, '$.reviewText') AS text_type,
         json_extract_string(line::JSON, '$.reviewText') AS review_text,
         json_type(line::JSON, '$.overall') AS rating_type,
         json_extract_string(line::JSON, '$.overall') AS rating_text
  FROM raw WHERE json_valid(line)
),
cand AS (
  SELECT line_id, review_text,
         CASE WHEN rating_type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(rating_text AS DOUBLE)
              WHEN rating_type = 'VARCHAR' AND regexp_full_match(rating_text, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$')
                THEN TRY_CAST(trim(rating_text) AS DOUBLE) END AS overall
  FROM typed
  WHERE is_obj AND text_type = 'VARCHAR' AND rating_type IS NOT NULL AND rating_type <> 'NULL'
    AND length(review_text) > 20
),
winners AS (
  SELECT review_text, min(line_id) AS review_id, arg_min(overall, line_id) AS overall FROM cand GROUP BY review_text
)
SELECT review_id, CAST(trunc(overall) AS INTEGER) AS overall,
       CASE WHEN trunc(overall) >= 4 THEN 'positive' WHEN trunc(overall) = 3 THEN 'neutral' ELSE 'negative' END AS sentiment,
       CASE WHEN regexp_matches(lower(review_text), 'price|cost|expensive|cheap|affordable|worth|value') THEN 'price'
            WHEN regexp_matches(lower(review_text), 'quality|material|build|durable|broke|excellent|poor') THEN 'quality'
            WHEN regexp_matches(lower(review_text), 'shipping|delivery|arrived|dispatch|late|fast|slow') THEN 'delivery'
            WHEN regexp_matches(lower(review_text), 'service|support|return|refund|customer|helpful|rude') THEN 'service'
            ELSE 'general' END AS aspect,
       trim(review_text, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32)
            || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197)
            || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287)
            || chr(12288)) AS text
FROM winners WHERE overall IS NOT NULL AND NOT isnan(overall) AND abs(overall) < 2147483648
"""

CORPUS_ASPECT_SENTIMENT_SQL = (
    "WITH clean AS ("
    + CLEAN_REVIEWS_SQL
    + """),
a(aspect, pos) AS (VALUES ('price', 1), ('quality', 2), ('delivery', 3), ('service', 4), ('general', 5))
SELECT a.aspect,
       (SELECT count(*) FROM clean c WHERE c.aspect = a.aspect AND c.sentiment = 'positive') AS positive,
       (SELECT count(*) FROM clean c WHERE c.aspect = a.aspect AND c.sentiment = 'neutral') AS neutral,
       (SELECT count(*) FROM clean c WHERE c.aspect = a.aspect AND c.sentiment = 'negative') AS negative
FROM a ORDER BY pos
"""
)

CLEAN_RATING_COUNTS_SQL = (
    "WITH clean AS ("
    + CLEAN_REVIEWS_SQL
    + """)
SELECT overall, count(*) AS reviews, min(sentiment) AS sentiment FROM clean GROUP BY overall
"""
)

STAGE_ROW_COUNTS_SQL = (
    "WITH clean AS ("
    + CLEAN_REVIEWS_SQL
    + """),
n AS (SELECT
  (SELECT count(*) FROM review_lines) AS raw_lines,
  (SELECT count(*) FROM review_lines WHERE json_valid(line) AND json_type(line::JSON) = 'OBJECT') AS records,
  (SELECT count(*) FROM clean) AS clean,
  (SELECT count(*) FROM clean WHERE length(text) > 10) AS eligible)
SELECT * FROM (VALUES ('raw_lines', (SELECT raw_lines FROM n)), ('records', (SELECT records FROM n)),
  ('clean', (SELECT clean FROM n)), ('eligible', (SELECT eligible FROM n)),
  ('train', (SELECT least(50000, eligible) - CAST(ceil(0.2 * least(50000, eligible)) AS BIGINT) FROM n)),
  ('test', (SELECT CAST(ceil(0.2 * least(50000, eligible)) AS BIGINT) FROM n))) AS t(stage, rows)
"""
)

CLEAN_MEAN_LENGTH_SQL = "SELECT avg(length(text)) AS mean FROM (" + CLEAN_REVIEWS_SQL + ")"

# Lines with their ingest status, the building block of the reject and duplicate reports.
_LINE_STATUS_SQL = """
SELECT line_id, line, true AS valid, json_type(line) = 'OBJECT' AS is_obj,
       json_type(line, '$.reviewText') AS text_type, json_extract_string(line, '$.reviewText') AS review_text,
       json_type(line, '$.overall') AS rating_type, json_extract_string(line, '$.overall') AS rating_text
FROM review_lines WHERE json_valid(line)
UNION ALL
SELECT line_id, line, false, NULL, NULL, NULL, NULL, NULL FROM review_lines WHERE NOT json_valid(line)
"""

_CANDIDATES_SQL = (
    "WITH s AS ("
    + _LINE_STATUS_SQL
    + r""")
SELECT line_id, review_text,
       CASE WHEN rating_type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(rating_text AS DOUBLE)
            WHEN rating_type = 'VARCHAR' AND regexp_full_match(rating_text, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$')
              THEN TRY_CAST(trim(rating_text) AS DOUBLE) END AS overall
FROM s
WHERE is_obj AND text_type = 'VARCHAR' AND rating_type IS NOT NULL AND rating_type <> 'NULL' AND length(review_text) > 20
"""
)

CONFLICTING_DUPLICATES_SQL = (
    "WITH c AS ("
    + _CANDIDATES_SQL
    + """)
SELECT review_text, count(*) AS copies, min(line_id) AS first_line_id, arg_min(overall, line_id) AS winning_overall,
       count(DISTINCT overall) AS distinct_ratings, count(DISTINCT overall) > 1 AS conflicting
FROM c GROUP BY review_text HAVING count(*) > 1
"""
)

REJECT_REVIEW_LINES_SQL = (
    "WITH s AS ("
    + _LINE_STATUS_SQL
    + "), c AS ("
    + _CANDIDATES_SQL
    + """),
w AS (SELECT review_text, min(line_id) AS line_id, arg_min(overall, line_id) AS overall FROM c GROUP BY review_text)
SELECT line_id, CASE WHEN NOT valid THEN 'not_json'
                     WHEN NOT is_obj THEN 'not_object'
                     WHEN text_type IS DISTINCT FROM 'VARCHAR' THEN 'no_text'
                     WHEN rating_type IS NULL OR rating_type = 'NULL' THEN 'no_rating'
                     ELSE 'too_short' END AS reason
FROM s WHERE line_id NOT IN (SELECT line_id FROM c)
UNION ALL
SELECT line_id, 'duplicate' FROM c WHERE line_id NOT IN (SELECT line_id FROM w)
UNION ALL
SELECT line_id, 'bad_rating' FROM w WHERE overall IS NULL OR isnan(overall) OR abs(overall) >= 2147483648
"""
)

_TERMS_SQL = (
    "WITH clean AS ("
    + CLEAN_REVIEWS_SQL
    + r"""),
t AS (SELECT review_id, regexp_extract_all(lower(text), '[\pL\pN_]{2,}') AS tok FROM clean),
g AS (SELECT review_id, list_concat(tok, list_transform(range(1, len(tok)), lambda i: tok[i] || ' ' || tok[i + 1])) AS terms
      FROM t)
SELECT review_id, unnest(terms) AS term FROM g
"""
)

REVIEW_TERM_COUNTS_SQL = "SELECT review_id, term, count(*) AS count FROM (" + _TERMS_SQL + ") GROUP BY review_id, term"

NGRAM_VOCABULARY_SQL = (
    "WITH c AS ("
    + REVIEW_TERM_COUNTS_SQL
    + """),
tot AS (SELECT term, CAST(sum(count) AS BIGINT) AS total_count, count(*) AS doc_freq FROM c GROUP BY term),
kept AS (SELECT * FROM tot ORDER BY total_count DESC, term ASC LIMIT 50000)
SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_index, total_count, doc_freq FROM kept
"""
)

PARSE_REVIEW_LINES_SQL = r"""
WITH v AS (SELECT line_id, line FROM review_lines WHERE json_valid(line)),
o AS (SELECT line_id, line FROM v WHERE json_type(line) = 'OBJECT'),
f AS (
  SELECT line_id,
         CASE WHEN json_type(line, '$.reviewText') = 'VARCHAR' THEN json_extract_string(line, '$.reviewText') END AS review_text,
         json_type(line, '$.overall') AS rating_type, json_extract_string(line, '$.overall') AS rating_text,
         CASE WHEN json_type(line, '$.summary') = 'VARCHAR' THEN json_extract_string(line, '$.summary') END AS summary,
         CASE WHEN json_type(line, '$.reviewerID') = 'VARCHAR' THEN json_extract_string(line, '$.reviewerID') END AS reviewer_id,
         CASE WHEN json_type(line, '$.reviewerName') = 'VARCHAR' THEN json_extract_string(line, '$.reviewerName') END AS reviewer_name,
         CASE WHEN json_type(line, '$.asin') = 'VARCHAR' THEN json_extract_string(line, '$.asin') END AS asin,
         CASE WHEN json_type(line, '$.verified') = 'BOOLEAN' THEN json_extract_string(line, '$.verified') = 'true' END AS verified,
         CASE WHEN json_type(line, '$.vote') = 'VARCHAR' THEN json_extract_string(line, '$.vote') END AS vote_text,
         CASE WHEN json_type(line, '$.unixReviewTime') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN CAST(json_extract_string(line, '$.unixReviewTime') AS DOUBLE) END AS review_seconds
  FROM o)
SELECT line_id, review_text,
       CASE WHEN rating_type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(rating_text AS DOUBLE)
            WHEN rating_type = 'VARCHAR' AND regexp_full_match(rating_text, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$')
              THEN TRY_CAST(trim(rating_text) AS DOUBLE) END AS overall,
       summary, reviewer_id, reviewer_name, asin, verified,
       CASE WHEN regexp_full_match(vote_text, '[0-9]+|[0-9]{1,3}(,[0-9]{3})+') THEN CAST(replace(vote_text, ',', '') AS BIGINT) END
         AS vote,
       timezone('UTC', to_timestamp(review_seconds)) AS review_time
FROM f
"""

REVIEW_TFIDF_SQL = (
    "WITH c AS ("
    + REVIEW_TERM_COUNTS_SQL
    + "), v AS ("
    + NGRAM_VOCABULARY_SQL
    + "), n AS (SELECT count(*) AS n FROM ("
    + CLEAN_REVIEWS_SQL
    + """)),
r AS (SELECT c.review_id, c.term, c.count * (ln((1 + n.n) / (1 + v.doc_freq)) + 1) AS raw
      FROM c JOIN v ON c.term = v.term CROSS JOIN n)
SELECT review_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY review_id)) AS weight FROM r
"""
)

CORPUS_PROFILE_SQL = (
    "WITH clean AS ("
    + CLEAN_REVIEWS_SQL
    + """),
n AS (SELECT count(*) AS n FROM clean),
s AS (SELECT sentiment AS k, count(*) / (SELECT n FROM n) AS v FROM clean GROUP BY sentiment),
a AS (SELECT aspect AS k, count(*) / (SELECT n FROM n) AS v FROM clean GROUP BY aspect)
SELECT avg(length(text)) AS text_length_mean, stddev_samp(length(text)) AS text_length_std,
       quantile_cont(length(text), 0.95) AS text_length_p95,
       (SELECT map_from_entries(list({'k': k, 'v': v} ORDER BY k)) FROM s) AS sentiment_dist,
       (SELECT map_from_entries(list({'k': k, 'v': v} ORDER BY k)) FROM a) AS aspect_dist,
       count(*) AS n_samples
FROM clean
"""
)
