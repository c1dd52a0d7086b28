"""Corpus queries that apply each operator, with its production settings, to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    floor,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
    when,
)

from leadledger.llm.archive_reader import read_index, read_records, resolve_revisits
from leadledger.llm.archive_writer import write_archives
from leadledger.llm.columns import is_finite_vector
from leadledger.llm.embedding_dedup import embedding_groups
from leadledger.llm.language_id import identify_languages, train_language_model
from leadledger.llm.line_dedup import remove_repeated_lines
from leadledger.llm.mixing import MixtureLevel, MixtureRecipe, count_words, mix_sources
from leadledger.llm.sentence_pieces import encode_pieces
from leadledger.llm.simhash import simhash_groups
from leadledger.llm.token_counts import count_tokens
from leadledger.llm.token_shards import (
    ids_checksum,
    read_token_shards,
    write_token_shards,
)
from leadledger.llm.tokenizer_files import tokenizer_path
from leadledger.llm.vector_search import top_k_search
from leadledger.sources.tables import read_table
from leadledger.sources.workspace import create_work_dir

COUNTING_TOKENIZER = "byte_bpe_50k.json"
STREAM_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
EOS_TOKEN_ID = 2
CONTEXT_TOKENS = 1024
QUANTIZATION_STEPS = 1024
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4

# Sources by domain. Unlisted sources default to the `web` domain.
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7", "src8"),
}


def training_recipe() -> MixtureRecipe:
    """Build a recipe that matches the corpus token count and upweights books and lower-resource languages.

    Each document is sampled at most twice.
    """
    cases = (
        when(col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    domains = MixtureLevel(
        coalesce(*cases, lit("web")), {"web": 50, "news": 25, "books": 25}
    )
    languages = MixtureLevel(
        "lang", {"en": 50, "de": 18, "fr": 18, "es": 14}, default_weight=2
    )
    return MixtureRecipe(
        [domains, languages, MixtureLevel("source")], max_epochs=2, seed=1
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans, with 25% `held_out` of training to measure accuracy."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "spans"
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), referred AS (
    SELECT *, CASE WHEN payload_bytes >= 100 THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END
        AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM referred
"""


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages, then read back each record's metadata and the size and digest of its resolved payload."""
    archive_dir = output_dir or create_work_dir(spark, "web_archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    payload_cols = {
        "payload_bytes": octet_length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    records = read_records(read_index(spark, archive_dir)).withColumns(payload_cols)
    records = records.select(
        "page_id", "record_id", "record_type", "refers_to_record", *payload_cols
    )
    return resolve_revisits(records, *payload_cols).select(
        "page_id", *payload_cols, "record_type", "refers_to"
    )


NEAREST_EMBEDDINGS_SQL = """
WITH quantized AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS steps
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT asking.vec_id AS query_id, other.vec_id, list_dot_product(asking.steps, other.steps)::BIGINT AS score
    FROM quantized asking JOIN quantized other ON asking.vec_id <> other.vec_id
    WHERE asking.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbors of every 100th embedding by exact inner product search over quantized vectors."""
    valid_embeddings = read_table(spark, data_dir, "embeddings").filter(
        is_finite_vector(col("embedding"))
    )
    quantized = transform(
        "embedding",
        lambda component: floor(QUANTIZATION_STEPS * component.cast("double")),
    )
    vectors = valid_embeddings.select("vec_id", quantized.alias("embedding"))
    return top_k_search(vectors, vectors.filter(col("vec_id") % 100 == 0), k=10)


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum ID in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = simhash_groups(
        docs, shingle_words=SHINGLE_WORDS, max_distance=MAX_HAMMING_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def encoded_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode each row with SentencePiece and return `doc_id`, `n_pieces`, `piece_ids` and a `round_trip` flag."""
    encoded = encode_pieces(
        docs.select("doc_id", "text"), tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    return encoded.select(
        "doc_id",
        size("piece_ids").cast("long").alias("n_pieces"),
        "piece_ids",
        "round_trip",
    )


def document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece IDs and whether they decode to the original text."""
    return encoded_documents(read_table(spark, data_dir, "documents"), tokenizer_dir)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match same-label embeddings at cosine similarity >= 0.98 and return each one's links, group and keep flag."""
    return embedding_groups(
        read_table(spark, data_dir, "embeddings"), label_column="label", min_cosine=0.98
    )


def token_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as one token stream, then read back each document's offset, length and checksum."""
    stream_dir = output_dir or create_work_dir(spark, "token_stream")
    docs = read_table(spark, data_dir, "documents")
    tokenizer_file = tokenizer_path(STREAM_TOKENIZER, tokenizer_dir)
    write_token_shards(
        docs, stream_dir, tokenizer_file, EOS_TOKEN_ID, metadata=["lang", "source"]
    )
    checksum = ids_checksum(spark, "token_ids").alias("ids_crc32")
    return read_token_shards(spark, stream_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines and return each document's remaining text and removed line count."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the training mixture: one row per document and epoch, with its domain, language, source and word count."""
    recipe = training_recipe()
    sampled = mix_sources(
        read_table(spark, data_dir, "documents").select(
            "doc_id", "text", "lang", "source"
        ),
        recipe,
    )
    domain = recipe.levels[0].name().alias("domain")
    return sampled.select(
        "doc_id",
        "epoch",
        domain,
        "lang",
        "source",
        count_words("text").alias("n_tokens"),
    )
