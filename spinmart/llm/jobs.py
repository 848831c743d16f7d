"""Jobs that each run one operator over a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    length,
    lit,
    regexp_replace,
    sha2,
)

from spinmart import scratch
from spinmart.frames import create_small_df
from spinmart.llm import (
    forest,
    language,
    mixing,
    simhash,
    toxicity,
    urls,
    warc,
    warc_writer,
)
from spinmart.llm.chat import build_training_examples
from spinmart.llm.corpus import in_fold, read_table
from spinmart.llm.phrases import with_fingerprints
from spinmart.llm.pieces import Tokenizer
from spinmart.llm.segmentation import count_words

# (number of folds, holdout fold). Labels in the holdout fold are reserved for evaluation.
LANGUAGE_HOLDOUT = (4, 2)
TOXICITY_HOLDOUT = (3, 1)

SOURCE_WEIGHTS = (1, 2, 3)

URL_RULES = (
    (urls.ALLOW, "com", "/"),
    (urls.BLOCK, "example.com", "/en/"),
    (urls.ALLOW, "www.example.com", "/en/"),
    (urls.BLOCK, "net", "/es/"),
    (urls.BLOCK, "net", "/fr/"),
)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token IDs and check that they decode to its text."""
    return tokenize_documents(read_table(spark, data_dir, "documents"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as zipped WARC records, then read back and summarize each record."""
    pages = read_table(spark, data_dir, "pages")
    packages = warc_writer.write_packages(
        pages, scratch.create_folder(spark, "packages")
    )
    summary_columns = {
        "payload_bytes": length("payload").cast("bigint"),
        "payload_digest": sha2("payload", 256),
    }
    records = warc.read_packages(packages).withColumns(summary_columns).drop("payload")
    resolved = warc.resolve_revisits(records, list(summary_columns))
    return resolved.select(
        "page_id", *summary_columns, "record_type", "refers_to", "url"
    )


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify page URLs as allowed or blocked, segmenting names with a lexicon from page text."""
    pages = read_table(spark, data_dir, "pages")
    lexicon = count_words(pages, regexp_replace("html", "<[^<>]*>", " "))
    rules = create_small_df(
        spark, URL_RULES, verdict="string", host="string", path="string"
    )
    classified = urls.classify_urls(pages.select("page_id", "url"), rules, lexicon)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources by weight and count the words sampled from each document."""
    documents = read_table(spark, data_dir, "documents")
    mix_plan = mixing.plan_mix(documents, mixing.cycled_weights(SOURCE_WEIGHTS))
    copy_count = count("copy")
    return (
        mixing.explode_copies(mix_plan, keep_untaken=True)
        .groupBy("doc_id", "size", "source_size", "target")
        .agg((copy_count * col("size")).alias("taken"), copy_count.alias("copies"))
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those in the holdout set."""
    documents = read_table(spark, data_dir, "documents")
    scored = toxicity.score(documents, fit_toxicity_model(spark, data_dir))
    held_out = in_fold("doc_id", *TOXICITY_HOLDOUT).alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted")


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's Lempel-Ziv phrase fingerprint."""
    fingerprinted = with_fingerprints(
        read_table(spark, data_dir, "documents"), {"text": "fingerprint"}
    )
    return fingerprinted.select("doc_id", "fingerprint")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag the documents in the holdout set."""
    documents = read_table(spark, data_dir, "documents")
    predictions = language.detect_language(
        documents, fit_language_model(spark, data_dir)
    )
    held_out = in_fold("doc_id", *LANGUAGE_HOLDOUT).alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def group_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings that share a label and have a cosine similarity of at least 0.93."""
    return forest.link_embeddings(read_table(spark, data_dir, "embeddings"))


def expand_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one formatted training example per assistant turn."""
    return build_training_examples(read_table(spark, data_dir, "conversations"))


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by SimHash (three-word shingles, Hamming distance <= 2)."""
    return simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))


def fit_language_model(spark: SparkSession, data_dir: str) -> language.LanguageModel:
    """Fit the language identification model on the documents, excluding the holdout set."""
    documents = read_table(spark, data_dir, "documents")
    return language.fit(documents.filter(~in_fold("doc_id", *LANGUAGE_HOLDOUT)))


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity model on the labelled documents, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(
        ~in_fold("doc_id", *TOXICITY_HOLDOUT)
    )
    return toxicity.fit(read_table(spark, data_dir, "documents"), labels)


def tokenize_documents(documents: DataFrame) -> DataFrame:
    """Replace ``text`` with ``ids``, ``n_tokens`` and a ``round_trip`` flag (true if lossless)."""
    encoded = Tokenizer(documents.sparkSession).encode_and_verify(documents)
    n_tokens = coalesce(array_size("ids"), lit(0)).cast("bigint")
    return encoded.withColumn("n_tokens", n_tokens).drop("text")
