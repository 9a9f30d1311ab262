"""Corpus processing jobs exposed as named queries over a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.llm import (
    language,
    packing,
    secret_scan,
    simhash,
    token_files,
    toxicity,
    warc,
)
from strongroom.llm.decontamination import find_benchmark_matches
from strongroom.llm.tokenizing import resolve_tokenizer_path
from strongroom.sources.folders import ScratchFolder
from strongroom.sources.inputs import read_input

TOKENIZER_FILENAME = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
PACKED_END_ID = 0
STORED_END_ID = 2
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3


def is_holdout_document() -> Column:
    """Return whether a document is in the 25% holdout set excluded from classifier training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def build_packing_plan(documents_df: DataFrame) -> DataFrame:
    """Return the sequence and offset of each document piece, with a checksum instead of token ids."""
    tokenizer_path = resolve_tokenizer_path(TOKENIZER_FILENAME)
    pieces_df = packing.tokenize_and_split(
        documents_df, tokenizer_path, PACKED_END_ID, SEQUENCE_TOKENS
    )
    return packing.pack(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, excluding the holdout set."""
    labels_df = read_input(spark, data_dir, "labels").filter(~is_holdout_document())
    return toxicity.fit_toxicity_model(
        read_input(spark, data_dir, "documents"), labels_df
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document and the closest match by edit distance.

    ``matches`` is a comma-separated list of all matches as ``item_id:edits``, closest first.
    """

    def format_match(match: Column) -> Column:
        return F.format_string("%d:%d", match["item_id"], match["edits"])

    documents_df, benchmark_df = (
        read_input(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    closest_match = F.array_min("matches")
    return find_benchmark_matches(documents_df, benchmark_df).select(
        "document.doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").alias("n_items"),
        closest_match["item_id"].alias("closest_item"),
        closest_match["edits"].alias("edits"),
        F.array_join(F.transform(F.sort_array("matches"), format_match), ",").alias(
            "matches"
        ),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences using best-fit bin packing."""
    return build_packing_plan(read_input(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on the 75% training split and predict for all documents."""
    documents_df = read_input(spark, data_dir, "documents")
    prediction = language.fit_language_model(
        documents_df.filter(~is_holdout_document())
    ).identify("text")
    return documents_df.select(
        "doc_id",
        is_holdout_document().alias("held_out"),
        prediction["lang"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    documents_df = read_input(spark, data_dir, "documents")
    groups_df = simhash.find_near_duplicate_groups(
        documents_df, SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to bit-packed token files, read them back and summarise each document."""
    documents_df = read_input(spark, data_dir, "documents")
    folder = ScratchFolder(spark, "tokens")
    token_files.write_token_files(
        documents_df,
        folder.path,
        resolve_tokenizer_path(TOKENIZER_FILENAME),
        STORED_END_ID,
    )
    tokens_df = token_files.read_token_files(spark, folder.path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, and return the records read back."""
    folder = ScratchFolder(spark, "archives")
    warc.write_archives(read_input(spark, data_dir, "pages"), folder.path)
    records_df = warc.read_archives(spark, folder.path)
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on the 75% training split of the labels and score all documents."""
    score = train_toxicity_model(spark, data_dir).score("text").alias("score")
    documents_df = read_input(spark, data_dir, "documents")
    scored_df = documents_df.select(
        "doc_id", is_holdout_document().alias("held_out"), score
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the secrets in each document, with a digest of the base rules' spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    documents_df = read_input(spark, data_dir, "documents")
    return documents_df.select(
        "doc_id", secret_scan.find_secret_spans("text").alias("spans")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )
