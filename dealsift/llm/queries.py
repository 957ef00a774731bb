"""Predefined corpus queries and pipeline stages over a directory containing these tables as ``<name>.parquet``.

* ``documents``: ``doc_id``, ``text``, ``lang`` and any other columns.
* ``labels``: ``doc_id`` and the 0/1 labels ``quality`` and ``toxic``, for a subset of the documents.
* ``benchmark``: ``item_id``, ``text``.
* ``embeddings``: ``vec_id``, ``embedding``.
* ``pages``: ``page_id``, ``url``, ``html``.
* ``conversations``: ``conv_id``, ``turn``, ``role``, ``text``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from dealsift.llm.byte_pairs import BytePairVocabulary
from dealsift.llm.chat_format import format_conversations, build_training_examples
from dealsift.llm.collocations import mine_collocations, top_collocations
from dealsift.llm.corpus import text_bytes
from dealsift.llm.decontamination import find_overlaps, remove_contaminated
from dealsift.llm.embedding_duplicates import group_embeddings
from dealsift.llm.lattice import PieceModel
from dealsift.llm.likelihood import score_documents
from dealsift.llm.main_text import extract_main_text
from dealsift.llm.mixing import apply_mixture, plan_mixture
from dealsift.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from dealsift.llm.packing import pack_documents, write_packed
from dealsift.llm.prefix_trie import build_prefix_trie, trie_report
from dealsift.llm.quality import (
    RuleEnsemble,
    fit_rule_ensemble,
    keep_good_documents,
    score_quality,
)
from dealsift.llm.sharding import assign_shards, compute_shard
from dealsift.llm.tokenizer_files import tokenizer_file
from dealsift.llm.toxicity import fit_toxicity_model
from dealsift.sources.scratch import new_scratch_path
from dealsift.sources.tables import table_path

SHARDS = 40
PIECE_VOCABULARY = "piece_bpe_32k.model"
BPE_VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
DOMAIN_COLUMN = "lang"
DOMAIN_WEIGHTS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}
TOP_PHRASES = 2000


def jump_hash_shards(
    spark: SparkSession, tables: str, shards: int = SHARDS
) -> DataFrame:
    """Return each document's shard, slot, size and checksum, plus its assignment with ``shards + 1`` shards."""
    metadata = _read(spark, tables, "documents").select(
        "doc_id",
        (length(text_bytes()).cast("long") + 16).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
    )
    assigned = assign_shards(metadata.withColumn("law", lit("key")), "doc_id", shards)
    return assigned.withColumn(
        "grown_shard", compute_shard(assigned, "doc_id", shards + 1)
    )


def lattice_likelihoods(
    spark: SparkSession, tables: str, tokenizers: str | None = None
) -> DataFrame:
    """Score each document's likelihood under a subword model and a word model trained on 90% of the documents."""
    model = PieceModel.load(tokenizer_file(PIECE_VOCABULARY, tokenizers))
    return score_documents(
        _read(spark, tables, "documents"), model, held_out=_in_fold(0, of=10)
    )


def packed_sequences(
    spark: SparkSession, tables: str, tokenizers: str | None = None
) -> DataFrame:
    """Tokenize and pack all documents, write the sequences, and return the written data."""
    packed = pack_tokens(spark, _read(spark, tables, "documents"), tables, tokenizers)
    return write_packed(packed, new_scratch_path(spark, "packed"))


def multi_index_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return each embedding's near-duplicate group, along with the measured recall of the index."""
    result = group_embeddings(_read(spark, tables, "embeddings"))
    return result.groups.withColumn(
        "measured_recall", lit(result.recall).cast("double")
    )


def template_main_text(spark: SparkSession, tables: str) -> DataFrame:
    """Extract each page's main text, removing site boilerplate."""
    return extract_main_text(_read(spark, tables, "pages"))


def soft_mixture_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's domain posterior and the sampling rate needed to match ``DOMAIN_WEIGHTS``."""
    return _build_mixture_plan(_read(spark, tables, "documents")).drop("text_hash")


def kneser_ney_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of a fifth of the documents from training."""
    docs = _read(spark, tables, "documents")
    is_holdout = _in_fold(0, of=5)
    model = fit_toxicity_model(
        docs, _read_labels(spark, tables, "toxic").filter(~is_holdout)
    )
    return _predict_holdout(docs, is_holdout, model.score("text"))


def suffix_array_overlaps(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's benchmark overlap, the matching items and its longest verbatim match."""
    return find_overlaps(
        _read(spark, tables, "documents"), _read(spark, tables, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        *[
            col("longest")[name].alias(f"longest_{name}")
            for name in ("words", "start", "item_id", "item_start")
        ],
    )


def rule_ensemble_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's quality, holding out the labels of a third of the documents from training."""
    scored = score_quality(
        _read(spark, tables, "documents"), _fit_quality_model(spark, tables)
    )
    return _predict_holdout(scored, _is_quality_holdout(), col("score"))


def order_minhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's group of exact and near duplicates, and whether it is the one to keep."""
    return group_near_duplicates(_read(spark, tables, "documents"))


def chat_examples(spark: SparkSession, tables: str) -> DataFrame:
    """Format each conversation as a ChatML training example with a loss mask and a flag for valid turn order."""
    return build_training_examples(
        format_conversations(_read(spark, tables, "conversations"))
    )


def shared_prefixes(spark: SparkSession, tables: str) -> DataFrame:
    """Return each distinct conversation prefix with its conversation count and the bytes saved in its subtree."""
    return trie_report(build_prefix_trie(_read(spark, tables, "conversations")))


def quotient_filter_phrases(
    spark: SparkSession, tables: str, top: int = TOP_PHRASES
) -> DataFrame:
    """Return the top collocations per language, with counts of the phrase (a), its parts (l, r) and all words (n)."""
    top_phrases = top_collocations(
        mine_collocations(_read(spark, tables, "documents")), top
    )
    count_aliases = {"count": "a", "left_count": "l", "right_count": "r", "words": "n"}
    return top_phrases.select(
        "lang", "rank", "phrase", *count_aliases, "score"
    ).withColumnsRenamed(count_aliases)


def filter_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pipeline stage: filter documents with a quality model fitted on the labelled documents in ``tables``.

    Texts with no words, including null and empty ones, are dropped. All others are scored independently and in full,
    so duplicate rows get the same result. A score of exactly 0.5 is kept. Other columns pass through, and empty input
    returns no rows.
    """
    return keep_good_documents(docs, _fit_quality_model(spark, tables))


def deduplicate(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pipeline stage: keep one document per group of exact and near duplicates.

    The smallest id is kept (nulls last), and identical rows are reduced to one. Texts with no words form one group,
    and long texts are aligned in full. Other columns pass through, and empty input returns no rows.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pipeline stage: drop documents that contain a passage from the benchmark in ``tables``.

    Null and empty texts are kept, a match anywhere in a long text drops it, and duplicate rows get the same result.
    Other columns pass through, and empty input returns no rows.
    """
    return remove_contaminated(docs, _read(spark, tables, "benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pipeline stage: downsample or upsample documents so that the token distribution matches ``DOMAIN_WEIGHTS``.

    Rows with a null language are excluded from training but still sampled based on their text, and rows with no words
    use the priors. Long texts are counted in full, and duplicate rows each count. Other columns pass through, and
    empty input returns no rows.
    """
    return apply_mixture(docs, _build_mixture_plan(docs))


def pack_tokens(
    spark: SparkSession, docs: DataFrame, tables: str, tokenizers: str | None = None
) -> DataFrame:
    """Pipeline stage: tokenize documents and pack them into sequences of token ids.

    A null or empty text produces only the end token, and long texts are split without truncation. Duplicate rows are
    each packed, and ties in length are broken by id. Other columns are dropped, and empty input returns no rows.
    """
    return pack_documents(
        docs, BytePairVocabulary.load(tokenizer_file(BPE_VOCABULARY_FILE, tokenizers))
    )


def _read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, name))


def _read_labels(spark: SparkSession, tables: str, column: str) -> DataFrame:
    return _read(spark, tables, "labels").select("doc_id", col(column).alias("label"))


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` among ``of`` folds. Rows with a null id are in every fold."""
    return coalesce(crc32(col("doc_id").cast("string")) % of == fold, lit(True))


def _is_quality_holdout() -> Column:
    return _in_fold(1, of=3)


def _fit_quality_model(spark: SparkSession, tables: str) -> RuleEnsemble:
    labels = _read_labels(spark, tables, "quality").filter(~_is_quality_holdout())
    return fit_rule_ensemble(_read(spark, tables, "documents"), labels)


def _build_mixture_plan(docs: DataFrame) -> DataFrame:
    return plan_mixture(
        docs, docs.select("doc_id", col(DOMAIN_COLUMN).alias("label")), DOMAIN_WEIGHTS
    )


def _predict_holdout(docs: DataFrame, is_holdout: Column, score: Column) -> DataFrame:
    scored = docs.select("doc_id", is_holdout.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))
