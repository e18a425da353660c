"""Jobs that run each corpus operator on a full table, and the stages of the corpus pipeline.

The data directory contains ``documents`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``), ``labels``
(``doc_id``, ``quality``, ``toxic``), ``pages`` (``page_id``, ``url``, ``html``), ``embeddings``
(``vec_id``, ``embedding``) and ``benchmark`` (``item_id``, ``text``), each as ``<table>.parquet``. The
classifiers hold out a fixed fold of the ids so that they can be evaluated on rows that were not used
for training.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtide.functions.expressions import array_of, derive
from cashtide.llm.frames import stored
from cashtide.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from cashtide.llm.language import fit_dictionaries, identify_language
from cashtide.llm.lexical import index_documents, search_index
from cashtide.llm.lines import drop_repeated_lines
from cashtide.llm.mixing import (
    MixPlan,
    assign_cyclic_weights,
    mix_sources,
    apply_mix,
    count_sampled_words,
)
from cashtide.llm.packing import SequenceCapacity, pack_documents
from cashtide.llm.quality import fit_quality, score_quality
from cashtide.llm.search import quantise, top_inner_products
from cashtide.llm.spelling import group_spellings, extract_word_occurrences
from cashtide.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from cashtide.llm.urls import classify_urls
from cashtide.llm.vector_dedup import find_near_duplicate_vectors
from cashtide.llm.warc import read_warc, resolve_revisits, write_warc
from cashtide.session import make_scratch_path


class HoldoutFold(NamedTuple):
    """Holds out the rows where the CRC-32 of the id string, modulo ``folds``, equals ``remainder``."""

    folds: int
    remainder: int

    @property
    def _test(self) -> str:
        return f"crc32(string(doc_id)) % {self.folds} = {self.remainder}"

    @property
    def held_out(self) -> str:
        """SQL expression for the ``held_out`` flag. Rows with a null id are neither held out nor used for training."""
        return f"coalesce({self._test}, false) AS held_out"

    def training(self, df: DataFrame) -> DataFrame:
        """Return the rows in the training split."""
        return df.where(f"NOT ({self._test})")


LANGUAGE_FOLD = HoldoutFold(5, 0)
QUALITY_FOLD = HoldoutFold(5, 0)
TOXICITY_FOLD = HoldoutFold(3, 1)
QUALITY_THRESHOLD, TOXICITY_THRESHOLD = 0.3, 0.7
SOURCE_WEIGHTS = (1, 2, 3)
# The document limit equals the token limit, so even single-token documents can fill a sequence.
SEQUENCE_CAPACITY = SequenceCapacity(tokens=4096, documents=4096)
MIN_GROUPED_WORD_LENGTH = 7
# Each rule is (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's position and token id checksum."""
    return pack_stage(
        spark, read_corpus_table(spark, data_dir, "documents"), data_dir
    ).drop("ids")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix with source weights 1, 2, 3, 1, ..."""
    return count_sampled_words(
        _plan_mix(read_corpus_table(spark, data_dir, "documents"))
    )


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the pages to a WARC archive in ``folder``, read it back, and summarise each page's record and payload."""
    folder = folder or make_scratch_path(spark, "archive")
    write_warc(read_corpus_table(spark, data_dir, "pages"), folder)
    payload_columns = {
        "payload_bytes": "bigint(length(payload))",
        "payload_digest": "sha1(payload)",
    }
    records = derive(read_warc(spark, folder), **payload_columns)
    records = stored(
        records.select(
            "page_id", "record_id", "refers_to_id", "record_type", *payload_columns
        )
    )
    return resolve_revisits(records, payload_columns).select(
        "page_id", *payload_columns, "record_type", "refers_to"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings linked by a cosine similarity of at least 0.9 and mark the one to keep in each group."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[tuple[str, str, str]] = URL_RULES,
) -> DataFrame:
    """Return whether each page's URL is allowed and which of the ``rules`` matched."""
    exploded_rules = spark.sql(
        f"SELECT explode(array({', '.join(map(array_of, rules))})) AS rule"
    )
    rules_df = exploded_rules.selectExpr(
        "rule[0] AS host", "rule[1] AS path", "rule[2] AS verdict"
    )
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url"), rules_df
    ).drop("url")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, with the supporting labelled examples as evidence."""
    scored = score_toxicity(
        _read_texts(spark, data_dir), _fit_toxicity_model(spark, data_dir)
    )
    prediction_expr = f"int(score >= {TOXICITY_THRESHOLD}) AS predicted"
    return scored.selectExpr(
        "doc_id",
        TOXICITY_FOLD.held_out,
        "score",
        prediction_expr,
        "to_json(evidence) AS evidence",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each document is to be high quality."""
    docs = _read_texts(spark, data_dir)
    scored = score_quality(
        docs,
        fit_quality(
            docs, _read_training_labels(spark, data_dir, "quality", QUALITY_FOLD)
        ),
    )
    prediction_expr = f"int(score >= {QUALITY_THRESHOLD}) AS predicted"
    return scored.selectExpr("doc_id", QUALITY_FOLD.held_out, "score", prediction_expr)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with the margin and whether it is large enough to accept."""
    predictions = identify_language(
        _read_texts(spark, data_dir), _fit_language_dictionaries(spark, data_dir)
    )
    return predictions.selectExpr(
        "doc_id", LANGUAGE_FOLD.held_out, "lang_pred", "score", "accepted"
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 0.85 on four-word shingles."""
    return find_near_duplicates(
        _read_texts(spark, data_dir), SimilarityConfig(words=4, threshold=0.85)
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each id divisible by 50, find the five other embeddings with the highest quantised inner product."""
    vectors = quantise(read_corpus_table(spark, data_dir, "embeddings"))
    return top_inner_products(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten BM25 matches for each benchmark item, to help detect benchmark contamination."""
    return search_index(
        index_documents(_read_texts(spark, data_dir)),
        read_corpus_table(spark, data_dir, "benchmark"),
        k=10,
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each recurring word of at least seven letters to a much more frequent spelling at edit distance 1, if any."""
    return group_spellings(
        extract_word_occurrences(_read_texts(spark, data_dir), MIN_GROUPED_WORD_LENGTH),
        MIN_GROUPED_WORD_LENGTH,
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in at least ten documents, and return per-document line counts and a digest of the remaining text."""
    digest_expr = "sha2(coalesce(text, ''), 256) AS kept_sha256"
    return drop_repeated_lines(_read_texts(spark, data_dir)).selectExpr(
        "doc_id", "n_lines", "n_dropped", digest_expr
    )


def language_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents confidently identified as one of the languages learned from ``data_dir``.

    Null texts, texts without letters and ties between languages are dropped. Each full text is classified independently,
    so duplicate rows get the same result. Empty input produces empty output, and all columns pass through unchanged.
    """
    return _unnest_other_columns(
        identify_language(
            _nest_other_columns(docs), _fit_language_dictionaries(spark, data_dir)
        ).where("accepted")
    )


def toxicity_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents classified as toxic based on the labelled examples in ``data_dir``.

    The threshold is inclusive, and null texts are treated as empty. Each full text is scored independently, so
    duplicate rows get the same result. Empty input produces empty output, and all columns pass through unchanged.
    """
    # Other stages have grown the executor heaps, leaving less memory for the index than in a standalone job.
    return drop_toxic(
        docs,
        _fit_toxicity_model(spark, data_dir, shards_per_pass=2),
        TOXICITY_THRESHOLD,
    )


def duplicate_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate documents linked by a Jaccard similarity of at least 0.8 on five-word shingles.

    Each group keeps a single row with the smallest id. Null and blank texts are all kept, and long texts
    are not truncated. Empty input produces empty output, and all columns pass through unchanged.
    """
    return drop_near_duplicates(docs, SimilarityConfig(words=5, threshold=0.8))


def mixing_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the source weights, treating null as its own source.

    A document appears up to three times with the same id. Partially sampled documents are cut to the sampled
    words, and ``n_chars`` is updated. Null and blank texts have no words, so they are dropped. Duplicate rows count
    as separate documents. Empty input produces empty output, and other columns pass through unchanged.
    """
    return derive(apply_mix(docs, _plan_mix(docs)), n_chars="bigint(length(text))")


def pack_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack their pieces into 4096-token sequences.

    A null or empty text becomes one end token, and a long text is split into several pieces. Duplicate rows are packed
    separately, each with its own ``document`` number. Empty input produces empty output, and other columns are ignored.
    """
    return pack_documents(docs, capacity=SEQUENCE_CAPACITY).selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
        "document",
        "ids",
    )


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str, fold: HoldoutFold
) -> DataFrame:
    return fold.training(read_corpus_table(spark, data_dir, "labels")).selectExpr(
        "doc_id", f"{label_column} AS label"
    )


def _fit_language_dictionaries(spark: SparkSession, data_dir: str) -> dict[str, bytes]:
    return fit_dictionaries(
        LANGUAGE_FOLD.training(read_corpus_table(spark, data_dir, "documents"))
    )


def _fit_toxicity_model(
    spark: SparkSession, data_dir: str, **options: int
) -> ToxicityModel:
    return fit_toxicity(
        _read_texts(spark, data_dir),
        _read_training_labels(spark, data_dir, "toxic", TOXICITY_FOLD),
        **options,
    )


def _plan_mix(docs: DataFrame) -> MixPlan:
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def _nest_other_columns(docs: DataFrame) -> DataFrame:
    """Keep ``text`` and nest the other columns in a struct so that an operator's output cannot overwrite them."""
    return docs.select(
        "text", F.struct("*").withField("text", F.lit("")).alias("others")
    )


def _unnest_other_columns(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("others").withField("text", F.col("text")).alias("doc")
    ).select("doc.*")
