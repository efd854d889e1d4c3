"""Five-stage pipeline that converts raw documents into token ids for training.

Each stage takes the session, the previous stage's output, and the corpus directory. Its result is
written to Parquet and read back for the next stage, so losing an executor only requires
recomputing part of one stage. All stages but the last preserve the document schema, and every
stage returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.llm import byte_bpe
from aislewise.llm.common.frames import temp_column_name
from aislewise.llm.corpus import Corpus, tokenizer_path
from aislewise.llm.jaccard.join import drop_near_duplicates
from aislewise.llm.language_id import LanguageModel
from aislewise.llm.mixing import Mixture, TemperedTarget
from aislewise.llm.queries import RANK_FILE
from aislewise.llm.secret_scan import SecretScanner, build_training_samples
from aislewise.llm.topics import TopicModel
from aislewise.session import build_session
from aislewise.sources.scratch import new_scratch_location, short_lived_scratch


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the detected language, using a model trained on the existing labels.

    Drops documents whose text is null, contains no letters, or has no dominant known language.
    If no document is labelled, the model has no known languages and all documents are dropped.
    """
    return LanguageModel.train(docs).keep_identified(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster linked by 80% Jaccard similarity of five-word shingles.

    A duplicate id is kept at most once. Documents with a null id or no words are all retained.
    """
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``, preserving all rows and null texts."""
    redacted_df = SecretScanner.train(build_training_samples(docs)).redact(docs)
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 60% of the corpus by word count, rebalancing by source, language and topic.

    A null source or language is its own category. Duplicate rows are kept or dropped together.
    """
    topic_col = temp_column_name()
    word_count_col = temp_column_name()
    annotated_df = TopicModel.train(docs).assign(docs, topic_col, word_count_col)
    targets = dict.fromkeys(["source", "lang", topic_col], TemperedTarget())
    mixture = Mixture.calibrate(annotated_df, targets, tokens=word_count_col)
    return mixture.sample(annotated_df).drop(topic_col, word_count_col)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode text as ``token_ids`` with byte-level BPE. A null text produces no ids."""
    encoded_df = byte_bpe.encode(
        docs, byte_bpe.Vocabulary.load(tokenizer_path(RANK_FILE))
    )
    return encoded_df.select("doc_id", "lang", "source", "n_tokens", "token_ids")


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", remove_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. The result is valid until the application ends."""
    docs = Corpus(spark, sf_dir).documents()
    for name, stage in STAGES:
        output_path = new_scratch_location(spark, name)
        with short_lived_scratch(spark):
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("folder", help="holds documents.parquet")
    parser.add_argument(
        "output", help="a folder that does not exist yet, for the token ids"
    )
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.folder).write.parquet(options.output)
