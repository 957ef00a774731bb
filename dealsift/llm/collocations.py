"""Mines collocations: phrases that occur far more often than the frequencies of their parts predict."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    call_function,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from dealsift.llm.corpus import working_space
from dealsift.llm.ngram_counts import frequent_ngrams
from dealsift.llm.word_shards import SHARD_BYTES, encode_words
from dealsift.scaling.ordering import with_position
from dealsift.scaling.skew import skew_join
from dealsift.session import session_settings
from dealsift.sources.scratch import materialize

MIN_COUNT, MAX_WORDS, COVER_PERCENT = 100, 5, 100
UNDETERMINED_LANGUAGE = "und"
SCORE_SCALE = 1000

# A row can be an entire shard, so keep Arrow batches small enough that a task holds one at a time.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def mine_collocations(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    cover_percent: int = COVER_PERCENT,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return every ``phrase`` of 2 to ``max_words`` words with ``count >= min_count``, per ``lang``.

    ASCII letters are lowercased. Words are split on spaces and tabs, and phrases never span a line break or any of
    ``.,;:!?``. Overlapping occurrences all count. Splitting a phrase after ``cut`` words gives parts that occur
    ``left_count`` and ``right_count`` times among the language's total ``words``, and the exact integer ``score``
    ``floor(1000 * count * words / (left_count * right_count))``. The lowest-scoring split is returned, the earliest
    on ties. A phrase is dropped if a longer frequent phrase contains it with at least ``cover_percent`` of its count.

    A null language becomes ``und``. Null and empty texts have no words, texts are never truncated, and duplicate
    rows are counted separately. Other columns are ignored, and empty input returns no rows.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError("A phrase has at least two words and occurs at least once.")
    texts = docs.select(
        coalesce(col("lang").cast("string"), lit(UNDETERMINED_LANGUAGE)).alias("lang"),
        "text",
    )
    with session_settings(docs.sparkSession, _SMALL_BATCH_CONF), working_space(
        docs.sparkSession
    ) as save_result:
        corpus = encode_words(texts, min_count, shard_bytes)
        ngrams = materialize(frequent_ngrams(corpus, max_words, min_count))
        phrases = materialize(
            _drop_subsumed_phrases(ngrams.filter(size("ids") > 1), cover_percent)
        )
        decoded = _decode_phrases(phrases, corpus.vocabulary).join(
            _with_split_counts(phrases, ngrams), "ids"
        )
        with_totals = skew_join(
            materialize(decoded), materialize(corpus.totals), ["lang"], row_key=["ids"]
        )
        scored = with_totals.withColumn(
            "weakest", array_min(transform("cuts", _score_split))
        )
        return save_result(
            scored.select(
                "lang", "phrase", "count", "weakest.*", col("n").alias("words")
            )
        )


def top_collocations(phrases: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` phrases per language, with a 1-based ``rank`` by score, then count, then phrase bytes."""
    ranked = with_position(
        phrases, ["lang"], [desc("score"), desc("count"), "phrase"], "rank"
    )
    return ranked.filter(col("rank") <= top_n)


def _drop_subsumed_phrases(phrases: DataFrame, cover_percent: int) -> DataFrame:
    """Drop phrases subsumed by a longer one. Checking one-word extensions suffices: counts never grow with length."""
    sub_length = size("ids") - 1
    subphrase = explode(
        array(F.slice("ids", 1, sub_length), F.slice("ids", 2, sub_length))
    ).alias("ids")
    covers = (
        phrases.filter(sub_length > 1)
        .select(subphrase, "count")
        .groupBy("ids")
        .agg(F.max("count").alias("cover"))
    )
    is_subsumed = 100 * col("cover") >= cover_percent * col("count")
    return (
        phrases.join(covers, "ids", "left")
        .filter(isnull("cover") | ~is_subsumed)
        .drop("cover")
    )


def _decode_phrases(phrases: DataFrame, vocabulary: DataFrame) -> DataFrame:
    word_ids = phrases.select("ids", "count", posexplode("ids").alias("place", "id"))
    words = skew_join(word_ids, vocabulary.drop("count"), ["id"], row_key=["ids"])
    ordered_words = sort_array(
        collect_list(struct("place", col("word").cast("string").alias("word")))
    )
    return words.groupBy("ids", "lang", "count").agg(
        array_join(ordered_words["word"], " ").alias("phrase")
    )


def _with_split_counts(phrases: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Return each phrase's ``cuts`` with the counts of both parts. Parts of a frequent phrase are always frequent."""
    cut = col("cut")
    split_parts = array(F.slice("ids", 1, cut), F.slice("ids", cut + 1, size("ids")))
    parts = phrases.select(
        "ids", explode(sequence(lit(1), size("ids") - 1)).alias("cut")
    )
    parts = parts.select("ids", "cut", posexplode(split_parts).alias("side", "part"))
    part_counts = skew_join(
        parts, ngrams.withColumnRenamed("ids", "part"), ["part"], row_key=["ids"]
    )
    side_aggs = [F.max(when(col("side") == side, col("count"))) for side in range(2)]
    splits = part_counts.groupBy("ids", "cut").agg(
        side_aggs[0].alias("left_count"), side_aggs[1].alias("right_count")
    )
    return splits.groupBy("ids").agg(
        collect_list(struct("cut", "left_count", "right_count")).alias("cuts")
    )


def _score_split(cut: Column) -> Column:
    def to_decimal(value: Column) -> Column:
        return value.cast("decimal(19,0)")

    numerator = to_decimal(col("count")) * to_decimal(col("n")) * SCORE_SCALE
    score = call_function(
        "div", numerator, to_decimal(cut["left_count"]) * to_decimal(cut["right_count"])
    )
    return struct(
        score.alias("score"),
        *[cut[name].alias(name) for name in ("cut", "left_count", "right_count")]
    )
