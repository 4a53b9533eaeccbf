"""Named queries over a dataset's ``documents``, ``labels``, ``pages`` and ``embeddings`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketmill.llm import (
    alignment,
    bpe,
    credentials,
    embeddings,
    mixing,
    simhash,
    token_files,
    toxicity,
    urls,
)
from docketmill.llm.byte_level import packed_token_ids
from docketmill.llm.corpus import read_corpus_table
from docketmill.llm.language import identify_languages
from docketmill.llm.language_model import fit_language_model
from docketmill.llm.lexicon_fitting import fit_lexicon
from docketmill.llm.pair_index import PairIndex
from docketmill.llm.substring_dedup import find_repeats
from docketmill.llm.vocabularies import tokenizer_path
from docketmill.runtime import create_scratch_dir

MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET = mixing.MixBudget(share=1.5, max_epochs=2)
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 2

URL_RULES = (
    urls.UrlRule(urls.ALLOW, "com", "/"),
    urls.UrlRule(urls.BLOCK, "example.com", "/en/"),
    urls.UrlRule(urls.ALLOW, "www.example.com", "/en/"),
    urls.UrlRule(urls.BLOCK, "net", "/es/"),
    urls.UrlRule(urls.BLOCK, "net", "/fr/"),
)


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def learn_lexicon(spark: SparkSession, data_dir: str) -> toxicity.Lexicon:
    """Extend the built-in lexicon using the dataset's labels, holding out 20% of them for testing."""
    train_labels_df = read_corpus_table(spark, data_dir, "labels").filter(
        ~_is_held_out()
    )
    return fit_lexicon(read_corpus_table(spark, data_dir, "documents"), train_labels_df)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    scored_df = toxicity.score_documents(
        read_corpus_table(spark, data_dir, "documents"), learn_lexicon(spark, data_dir)
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "hits",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix 1.5 times the corpus size, capped at two epochs."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    return mixing.plan_mix(
        docs_df, mixing.assign_cyclic_weights(docs_df, MIX_WEIGHTS), MIX_BUDGET
    ).drop("key")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, along with the matching rule."""
    pages_df = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return urls.classify_urls(pages_df, URL_RULES).drop("url")


URL_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM parts p LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, counts by kind, and a digest of the strong matches.

    Strong matches need no supporting match. They are reported in full, so an assignment's span starts at its name.
    """
    spans_df = credentials.collect_credential_spans(
        read_corpus_table(spark, data_dir, "documents")
    )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def to_sortable_span(span: Column) -> Column:
        start = F.when(span["strong"], span["match_start"]).otherwise(span["start"])
        return F.struct(
            start.alias("start"),
            *(span[name].alias(name) for name in ("detector", "end", "kind")),
        )

    def format_spans(spans: Column) -> Column:
        sorted_spans = F.sort_array(F.transform(spans, to_sortable_span))
        return F.array_join(
            F.transform(
                sorted_spans,
                lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]),
            ),
            ",",
        )

    return spans_df.select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        F.sha2(format_spans(F.filter("spans", lambda span: span["strong"])), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each page using a text model fitted on all documents."""
    model = fit_language_model(read_corpus_table(spark, data_dir, "documents"))
    return identify_languages(read_corpus_table(spark, data_dir, "pages"), model).drop(
        "posterior"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenizer = tokenizer_path(WORD_TOKENIZER)
    return bpe.encode_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("id_bytes", 256).alias("ids_sha256"),
        F.sha2(bpe.decode_token_ids("ids", tokenizer), 256).alias("decoded_sha256"),
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the first document in its near-duplicate group."""
    groups_df = simhash.simhash_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's count of near duplicates with the same label, and the first vector in its group."""
    return embeddings.group_similar_embeddings(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, token count and checksum."""
    output_dir = create_scratch_dir(spark, "tokens")
    docs_df = read_corpus_table(spark, data_dir, "documents")
    token_ids = packed_token_ids("text", tokenizer_path(BYTE_TOKENIZER))
    token_files.write_token_files(
        docs_df.select("doc_id", "text"), token_ids, output_dir, END_ID
    )
    stored_df = token_files.read_token_files(spark, output_dir)
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("id_bytes").alias("ids_crc32")
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score its links by corpus frequency."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    aligned_df = alignment.align_tokens(
        docs_df, tokenizer_path(BYTE_TOKENIZER), tokenizer_path(PIECE_MODEL)
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    scored_df = alignment.score_alignments(
        PairIndex.build(aligned_df.withColumn("groups_sha256", digest).drop("groups"))
    )
    count_cols = "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"
    return scored_df.select("doc_id", *count_cols, "groups_sha256", "n_private")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of bytes duplicated from earlier documents, and a digest of the remaining bytes."""
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return find_repeats(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
