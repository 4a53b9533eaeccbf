"""Corpus pipeline: filter toxic documents, remove near duplicates, redact credentials, mix sources and tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset directory. All stages except the last
preserve the columns of ``docs``. Null text is treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketmill import filesystem
from docketmill.llm import bpe, credentials, mixing, simhash, toxicity
from docketmill.llm.corpus import read_corpus_table
from docketmill.llm.execution import write_and_clean_shuffle
from docketmill.llm.queries import (
    MIX_BUDGET,
    MIX_WEIGHTS,
    WORD_TOKENIZER,
    learn_lexicon,
)
from docketmill.llm.vocabularies import tokenizer_path
from docketmill.runtime import create_scratch_dir, scratch_scope
from docketmill.sources.results import is_published, read_published, replacing


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a lexicon learned from the dataset's labels. Clean duplicates and empty texts are kept."""
    return toxicity.drop_toxic(docs, learn_lexicon(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each SimHash near-duplicate cluster. Empty texts form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets and access identifiers in the text with placeholders. No rows are dropped."""
    return credentials.redact_credentials(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its share of the word budget. Repeated rows keep their id."""
    return mixing.mix_documents(
        docs, mixing.assign_cyclic_weights(docs, MIX_WEIGHTS), MIX_BUDGET
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``(doc_id, n_tokens, ids, decoded)``, where ``decoded`` is the round-tripped text."""
    tokenizer = tokenizer_path(WORD_TOKENIZER)
    n_tokens = F.size("ids").cast("long")
    decoded = bpe.decode_token_ids("ids", tokenizer)
    encoded_df = bpe.encode_documents(docs, tokenizer)
    return encoded_df.select(
        "doc_id", n_tokens.alias("n_tokens"), "ids", decoded.alias("decoded")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scans", redact_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the dataset's documents, checkpointing each output as Parquet on shared storage.

    With ``out_dir``, each output is kept there under its stage name, and a rerun resumes from the first incomplete
    stage. Without it, each intermediate output is deleted as soon as the next one is written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_temp_dir = None
    resuming = True
    for name, stage in STAGES:
        stage_dir = f"{out_dir}/{name}" if out_dir else create_scratch_dir(spark, name)
        if not (resuming := resuming and is_published(spark, stage_dir)):
            with scratch_scope(spark), replacing(spark, stage_dir) as staging_dir:
                write_and_clean_shuffle(stage(spark, docs, sf_dir), staging_dir)
        if previous_temp_dir:
            filesystem.remove_temp_directory(spark, previous_temp_dir)
        docs = read_published(spark, stage_dir)
        previous_temp_dir = None if out_dir else stage_dir
    return docs
