"""Queries that run each operator on a folder of corpus tables and return compact result rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.llm import byte_bpe
from aislewise.llm.corpus import Corpus, is_held_out, tokenizer_path
from aislewise.llm.hamming_search import find_nearest_codes, binarise_embeddings
from aislewise.llm.jaccard.join import similarity_join
from aislewise.llm.jaccard.shingles import Similarity
from aislewise.llm.language_id import LanguageModel
from aislewise.llm.licenses.scan import scan_licenses
from aislewise.llm.mixing import Mixture, TemperedTarget
from aislewise.llm.multi_index import find_nearest_neighbours
from aislewise.llm.quality.classifier import QualityClassifier
from aislewise.llm.secret_scan import (
    RANDOM,
    RULES,
    SecretScanner,
    build_training_samples,
)
from aislewise.llm.token_counts import TokenizerFile, count_tokens
from aislewise.llm.topics import TopicModel

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
GOOD_FROM = 0.7


def approximate_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find five approximate nearest neighbours by cosine similarity for every fiftieth id."""
    embeddings = Corpus(spark, folder).embeddings()
    return find_nearest_neighbours(
        embeddings, embeddings.where(F.col("vec_id") % 50 == 0), count=5
    )


def hamming_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours by sign-bit Hamming distance for every hundredth id."""
    embeddings = Corpus(spark, folder).embeddings()
    queries = embeddings.where(F.col("vec_id") % 100 == 0)
    return find_nearest_codes(
        binarise_embeddings(embeddings), binarise_embeddings(queries), count=10
    )


HAMMING_NEIGHBOURS_SQL = """
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: x > 0) AS signs FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x != 0)) > 0
), pairs AS (
    SELECT q.vec_id AS query_id, e.vec_id,
           len(list_filter(list_zip(q.signs, e.signs), lambda s: s[1] != s[2]))::INTEGER AS distance
    FROM usable q JOIN usable e ON q.vec_id % 100 = 0 AND e.vec_id != q.vec_id
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY distance, vec_id))::INTEGER AS rank,
       vec_id, distance
FROM pairs QUALIFY rank <= 10
"""


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of documents at 85% Jaccard similarity on four-word shingles."""
    return similarity_join(
        Corpus(spark, folder).documents(), Similarity(words=4, percent=85)
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and of the decoded bytes."""
    vocabulary = byte_bpe.Vocabulary.load(tokenizer_path(RANK_FILE))
    encoded = byte_bpe.encode(Corpus(spark, folder).documents(), vocabulary)
    ids_as_text = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return byte_bpe.decode(encoded, vocabulary).select(
        "doc_id",
        "n_tokens",
        F.sha2(ids_as_text, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the spans of the secrets in each document, with a count per kind."""

    def count_spans(kind: str) -> Column:
        spans = F.filter("secrets", lambda span: span["kind"] == kind)
        return F.size(spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    documents = Corpus(spark, folder).documents()
    scanned = SecretScanner.train(build_training_samples(documents)).scan(documents)
    rule_spans = F.filter("secrets", lambda span: span["kind"] != RANDOM)
    return scanned.select(
        "doc_id",
        *(count_spans(rule.kind) for rule in RULES),
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_spans(RANDOM),
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window."""
    tokenizer = TokenizerFile.load(tokenizer_path(TOKENIZER_FILE))
    return count_tokens(Corpus(spark, folder).documents(), tokenizer).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return sampling probabilities and selection flags to rebalance source, language and topic."""
    documents = Corpus(spark, folder).documents()
    with_topics = TopicModel.train(documents).assign(documents)
    targets = dict.fromkeys(["source", "lang", "topic"], TemperedTarget())
    sampled = Mixture.calibrate(with_topics, targets, tokens="n_words").draw(
        with_topics
    )
    return sampled.select("doc_id", *targets, "n_words", "probability", "selected")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the held-out labels."""
    corpus = Corpus(spark, folder)
    documents = corpus.documents()
    classifier = QualityClassifier.train(
        documents, corpus.labels().where(~is_held_out())
    )
    return classifier.score(documents).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"),
        F.size("lines").alias("n_lines"),
        F.size(F.filter("lines", lambda line: ~line["is_good"])).alias("n_bad_lines"),
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licences in each document, scoring it by its highest-confidence match."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    base_matches = F.filter("licenses", lambda match: match["is_base"])
    return scan_licenses(Corpus(spark, folder).documents()).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches["label"]).alias("base_labels"),
        format_labels(F.col("licenses.label")).alias("labels"),
        F.zeroifnull(F.array_max("licenses.confidence")).alias("score"),
    )


def language_mixtures(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's main language with a model trained without the held-out documents."""
    documents = Corpus(spark, folder).documents()
    predictions = LanguageModel.train(documents.where(~is_held_out())).identify(
        documents
    )
    shares = F.transform(
        "languages", lambda e: F.format_string("%s:%.3f", e["lang"], e["share"])
    )
    return predictions.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        F.array_join(shares, ",").alias("languages"),
    )
