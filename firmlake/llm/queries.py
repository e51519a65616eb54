"""The corpus operators as jobs over a folder of tables.

Each function takes (spark, source_dir) and reads whole tables there:
``documents``, ``labels``, ``benchmark`` or ``pages``, as Parquet. The
operators have wider interfaces; these jobs fix their parameters.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.llm import (
    decontamination,
    lexical_search,
    main_text,
    mixing,
    near_duplicates,
    personal_data,
    quality_classifier,
    quality_rules,
    repeated_passages,
    subwords,
    token_files,
    url_rules,
    whitening,
)
from firmlake.session import fresh_dir

#: One fold of three is never trained on.
FOLDS, HELD_OUT_FOLD = 3, 1
TOKENIZER_NAME = "byte_bpe_50k.json"
PIECES_NAME = "piece_bpe_32k.model"
#: Site rules of the page crawl: which hosts and sections are wanted.
SITE_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _held_out() -> Column:
    """Whether a document is in the fold that models never see; a null id is not."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels of two folds in three."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    labels = _table(spark, source_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality_classifier.train(docs, labels.filter(~_held_out()))
    scores = quality_classifier.scored(docs, model)
    return scores.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: strict spans counted, all spans listed."""
    return personal_data.personal_data(_table(spark, source_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's group of near-duplicates and whether it is the one to keep."""
    return near_duplicates.near_duplicate_groups(_table(spark, source_dir, "documents"))


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document is text of a benchmark item."""
    return decontamination.benchmark_overlap(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def _tokens(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    """Write token files to a new folder and describe every document as read back from them."""
    folder = fresh_dir(spark, "token-files")
    token_files.write_token_files(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME), folder)
    n_tokens = (F.length("ids") / 4).cast("long")
    return token_files.read_token_files(spark, folder).select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def token_ids(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from token files.

    The tokenizer's folder defaults to the environment variable TOKENIZER_DIR.
    """
    return _tokens(spark, _table(spark, source_dir, "documents"), tokenizer_dir)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.main_text(_table(spark, source_dir, "pages"))


def repeated_passages_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold passages of other documents, and where."""
    return repeated_passages.repeated_passages(_table(spark, source_dir, "documents"))


def quality_rule_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of repetition and symbols in every document, and whether the quality rules keep it."""
    judged = quality_rules.judged_documents(_table(spark, source_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether every page's URL is wanted, by site rules and then by words that name unwanted hosts."""
    rules = [url_rules.address_rule(verdict, address) for verdict, address in SITE_RULES]
    rules += [url_rules.host_word_rule(word) for word in url_rules.UNWANTED_HOST_WORDS]
    return url_rules.judged_urls(_table(spark, source_dir, "pages"), rules)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document a mix at the target source weights takes."""
    mixed = mixing.sampled_copies(_table(spark, source_dir, "documents").select("doc_id", "text", "source"))
    taken = F.col("mix.size") * F.col("mix.copies")
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", taken.alias("taken"))


def subword_digests(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's SentencePiece ids, and digest of the text they decode to.

    The tokenizer's folder defaults to the environment variable TOKENIZER_DIR.
    """
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECES_NAME)
    encoded = subwords.encoded_documents(_table(spark, source_dir, "documents"), model_file)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding on the leading uncorrelated components."""
    return whitening.whitened(_table(spark, source_dir, "embeddings"))


def documents_for_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents closest in words to every benchmark item."""
    return lexical_search.best_documents(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pipeline stage: drop what the quality rules reject."""
    return quality_rules.kept_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pipeline stage: keep one document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pipeline stage: drop documents with benchmark text."""
    return decontamination.without_contaminated(docs, _table(spark, source_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pipeline stage: repeat or leave out documents so that sources meet their target weights."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pipeline stage: write the corpus as token files and describe each document in them."""
    return _tokens(spark, docs, None)
