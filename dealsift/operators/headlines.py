"""Extracts the company name from a headline such as 'Why Acme Pay went back to its backers'.

A token is a *non-name word* if the headline's capitalization marks it as prose, or if it is usually lowercase in the
same bigram in other headlines. Text with almost no non-name words is treated as a standalone name, even 'Paper Bags
India'. In a sentence, the candidates are the spans between non-name words and the spans that match a name known from
other texts. The subject of a funding verb ranks first, then a known name, then a span that rarely co-occurs with
another known name.

Neither headlines nor names have a length limit. All steps use only count aggregations and equi-joins.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    exists,
    explode,
    get,
    isnotnull,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    translate,
    trim,
    upper,
    when,
    zeroifnull,
)

from dealsift import rules
from dealsift.functions.names import investor_list
from dealsift.scaling.barriers import filter_without_pushdown
from dealsift.scaling.skew import skew_join
from dealsift.sources.scratch import materialize

# English verbs that follow a company name in funding news, and the deal terms that follow those verbs.
FUNDING_VERBS = (
    "raises",
    "raised",
    "bags",
    "secures",
    "secured",
    "lands",
    "closes",
    "gets",
    "nets",
    "snags",
    "receives",
    "attracts",
    "announces",
    "picks",
    "mops",
    "scoops",
    "wraps",
)
DEAL_WORDS = (
    "funds",
    "funding",
    "fresh",
    "seed",
    "series",
    "round",
    "cheque",
    "investment",
    "million",
    "crore",
)
# English function words that indicate a sentence, and connectors that may also appear inside a name.
FUNCTION_WORDS = (
    "a",
    "about",
    "after",
    "an",
    "are",
    "as",
    "at",
    "behind",
    "by",
    "for",
    "from",
    "has",
    "have",
    "here",
    "how",
    "in",
    "into",
    "is",
    "its",
    "on",
    "'s",
    "so",
    "that",
    "this",
    "to",
    "up",
    "was",
    "what",
    "when",
    "who",
    "why",
    "will",
    "with",
)
CONNECTORS = ("of", "the", "and", "&")
LEGAL_FORMS = (
    "inc",
    "incorporated",
    "ltd",
    "limited",
    "pvt",
    "private",
    "llc",
    "llp",
    "corp",
    "corporation",
    "plc",
)
# A name made up only of these words is a placeholder or a page title.
GENERIC_WORDS = (
    "unknown",
    "startup",
    "startups",
    "n a",
    "nan",
    "latest",
    "deals",
    "news",
    "funding",
    "just in",
)

# Minimum number of headlines needed to learn that a word in a bigram is a non-name word.
MIN_HEADLINES = 2

# Clause punctuation and monetary amounts are each replaced with a single marker token.
_BREAK, _MONEY, _VERB = "|", "$", ">"
_CLAUSE_BREAK_PATTERN = r"(?U)[:;|\\\n\[\]()]|\s[-–—]\s"
_AMOUNT_PATTERN = r"(?iU)(?:(?:US)?[$₹€£]|\b(?:USD|INR|Rs|EUR|GBP))\.?\s*+\d[\d,.]*+(?:\s*+(?:[km]|[mb]n|cr|lakh)\b)?"
_WORD_PATTERN = r"(?i)'s(?!\p{L})|[\p{L}\p{M}\p{N}]++(?:'(?!s(?!\p{L}))\p{L}++)*+|[&|$]"
_ACCENTED = "àáâãäåçèéêëìíîïñòóôõöùúûü"
_PLAIN = "aaaaaaceeeeiiiinooooouuuu"


def extract_company_names(records: DataFrame) -> DataFrame:
    """Return ``company_name`` as written and its join ``key`` per distinct ``startup_name`` that names a company."""
    tokenized = materialize(_tokenize_headlines(records))
    flagged = materialize(_flag_non_name_words(tokenized.drop("startup_name")))
    spans = materialize(
        _extract_candidate_spans(
            flagged, lambda pos: col("is_sentence") & col("wording")[pos]
        )
    )
    is_trusted = ~col("is_sentence") | (col("before_verb") & col("is_cased"))
    trusted_spans = spans.filter(is_trusted)
    known_keys = materialize(
        trusted_spans.select("key", lit(True).alias("is_known")).distinct()
    )

    candidates = skew_join(spans, known_keys, ["key"], "left", row_key=["headline"])
    matches = skew_join(
        _find_known_word_spans(flagged, trusted_spans),
        known_keys,
        ["key"],
        row_key=["headline"],
    )
    candidates = materialize(
        candidates.unionByName(matches).fillna({"is_known": False})
    )
    scored = skew_join(
        candidates,
        _count_non_subject_signals(records, candidates),
        ["key"],
        "left",
        row_key=["headline"],
    )
    precedence = struct(
        ~col("before_verb"),
        ~col("is_known"),
        zeroifnull("doubts"),
        -size(split("company_name", " ")),
        col("place") == 0,
        "place",
        "company_name",
    )
    best = scored.groupBy("headline").agg(
        min_by(struct("company_name", "key"), precedence).alias("best")
    )
    return (
        tokenized.select("headline", "startup_name")
        .join(best, "headline")
        .select("startup_name", "best.*")
    )


def _normalize_name(name: Column) -> Column:
    """Lowercase the name and strip accents, punctuation and whitespace. Return null for a placeholder."""
    is_generic = name.rlike(rf"(?i)\A(?:(?:{'|'.join(GENERIC_WORDS)})(?: |\z))*+\z")
    unaccented = translate(
        replace(lower(name), lit("&"), lit("and")), _ACCENTED, _PLAIN
    )
    return when(~is_generic, regexp_replace(unaccented, r"[^\p{L}\p{M}\p{N}]", ""))


def _tokenize_headlines(records: DataFrame) -> DataFrame:
    """Tokenize each distinct text into ``words`` and assign it a ``headline`` id.

    ``is_cased`` is true if capitalization distinguishes names from prose. The ids are stable only once the result is
    materialized.
    """
    marked = regexp_replace(
        translate("startup_name", "’", "'"), _AMOUNT_PATTERN, f" \\{_MONEY} "
    )
    marked = regexp_replace(marked, _CLAUSE_BREAK_PATTERN, _BREAK)
    headlines = (
        records.select("startup_name").filter(isnotnull("startup_name")).distinct()
    )
    words = regexp_extract_all(marked, lit(_WORD_PATTERN), 0)
    tokenized = headlines.withColumns(
        {"headline": monotonically_increasing_id(), "words": words}
    )
    stop_words = (*FUNCTION_WORDS, *CONNECTORS, *LEGAL_FORMS)
    has_prose = exists(
        "words", lambda word: _is_lower_case(word) & ~word.isin(*stop_words)
    )
    has_capitals = exists("words", lambda word: word != lower(word))
    return tokenized.withColumn("is_cased", has_prose & has_capitals)


def _with_lowercase_words(df: DataFrame) -> DataFrame:
    """Add the lowercase words as ``lowered``, which is cheaper to recompute than to store and shuffle."""
    return df.withColumn("lowered", transform("words", lambda word: lower(word)))


def _is_lower_case(word: Column) -> Column:
    return (word == lower(word)) & (word != upper(word))


def _flag_non_name_words(tokenized: DataFrame) -> DataFrame:
    """Add per-word flags: ``wording`` for all non-name words, ``usual`` for those that need not be lowercase here."""
    word_pos, word = col("at"), col("word")
    prev_word = get("lowered", word_pos - 1)
    next_word = get("lowered", word_pos + 1)
    bigrams = array(
        concat(prev_word, lit(" ["), word), concat(word, lit("] "), next_word)
    )
    words = _with_lowercase_words(tokenized).select(
        "*", posexplode("lowered").alias("at", "word")
    )
    is_lower = when(col("is_cased"), _is_lower_case(col("words")[word_pos])).alias(
        "is_lower"
    )
    contexts = materialize(
        words.select(
            "headline", "at", is_lower, explode(array_compact(bigrams)).alias("pair")
        )
    )
    case_counts = contexts.filter(isnotnull("is_lower")).groupBy("pair")
    case_counts = case_counts.agg(
        count_if("is_lower").alias("lower"), count("*").alias("cased")
    )
    prose_bigrams = case_counts.filter(
        (col("lower") >= MIN_HEADLINES) & (2 * col("lower") > col("cased"))
    )
    learned_positions = skew_join(
        contexts, prose_bigrams, ["pair"], "left_semi", row_key=["headline"]
    )
    learned_positions = learned_positions.groupBy("headline").agg(
        collect_set("at").alias("learned")
    )

    def is_common_word(token: Column, pos: Column) -> Column:
        prev_token = get("lowered", pos - 1)
        next_token = get("lowered", pos + 1)
        is_funding_phrase = token.isin(*FUNDING_VERBS) & next_token.isin(
            _MONEY, *FUNCTION_WORDS, *DEAL_WORDS
        )
        is_funding_phrase |= token.isin(*DEAL_WORDS) & prev_token.isin(
            _MONEY, *FUNDING_VERBS
        )
        is_likely_prose = (
            token.isin(*FUNCTION_WORDS)
            | is_funding_phrase
            | array_contains("learned", pos)
        )
        return token.isin(_BREAK, _MONEY) | (
            coalesce(is_likely_prose, lit(False)) & ~_has_name_capitalization(pos)
        )

    def is_non_name_word(token: Column, pos: Column) -> Column:
        return col("usual")[pos] | (col("is_cased") & _is_lower_case(token))

    flagged = _with_lowercase_words(
        tokenized.join(learned_positions, "headline", "left")
    )
    flagged = flagged.withColumn("usual", transform("lowered", is_common_word))
    flagged = flagged.withColumn("wording", transform("words", is_non_name_word)).drop(
        "learned"
    )
    non_names = F.filter(
        "lowered", lambda token, pos: col("wording")[pos] & ~token.isin(*CONNECTORS)
    )
    has_markers = arrays_overlap("lowered", lit([_BREAK, _MONEY]))
    return flagged.withColumn(
        "is_sentence", col("is_cased") | has_markers | (size(non_names) > 1)
    ).drop("lowered")


def _has_name_capitalization(pos: Column) -> Column:
    """Return whether capitalization marks the word as part of a name. The first word, always capitalized, is exempt."""
    return col("is_cased") & (pos > 0) & ~_is_lower_case(col("words")[pos])


def _extract_candidate_spans(
    flagged: DataFrame, is_separator: Callable[[Column], Column]
) -> DataFrame:
    """Split headlines into spans at separator positions, trimming outer connectors and trailing legal forms."""

    def mark_separator(word: Column, pos: Column) -> Column:
        delimiter = when(lower(word).isin(*FUNDING_VERBS), _VERB + _BREAK).otherwise(
            _BREAK
        )
        return when(
            is_separator(pos) & ~lower(word).isin(*CONNECTORS), delimiter
        ).otherwise(word)

    delimited = concat(
        lit(" "), array_join(transform("words", mark_separator), " "), lit(" ")
    )
    spans = flagged.select(
        "*", posexplode(split(delimited, f"[{_BREAK}]")).alias("place", "stretch")
    )
    leading = "|".join(CONNECTORS)
    trailing = "|".join((*CONNECTORS, *LEGAL_FORMS))
    name = trim(
        regexp_replace(
            "stretch",
            rf"(?i)\A(?: (?:{leading})(?= ))++|(?: (?:{trailing})(?= ))*+ >?\z",
            "",
        )
    )
    candidates = spans.withColumns(
        {"company_name": name, "before_verb": col("stretch").endswith(_VERB)}
    )
    keyed = candidates.withColumn("key", _normalize_name(col("company_name")))
    keyed = keyed.select(
        "headline",
        "is_cased",
        "is_sentence",
        "place",
        "before_verb",
        "company_name",
        "key",
    )
    return filter_without_pushdown(keyed, isnotnull("key"))


def _find_known_word_spans(flagged: DataFrame, known_names: DataFrame) -> DataFrame:
    """Find the longest spans in each sentence whose words occur in ``known_names``, matching case-insensitively."""
    sentences = flagged.filter("is_sentence")
    vocabulary = known_names.select(
        explode(split(lower("company_name"), " ")).alias("word")
    )
    words = _with_lowercase_words(sentences).select(
        "headline", posexplode("lowered").alias("at", "word")
    )
    known_words = skew_join(
        words, vocabulary, ["word"], "left_semi", row_key=["headline"]
    )
    matched = sentences.join(
        known_words.groupBy("headline").agg(collect_set("at").alias("familiar")),
        "headline",
    )

    def is_separator(pos: Column) -> Column:
        return col("usual")[pos] | ~(
            array_contains("familiar", pos) | _has_name_capitalization(pos)
        )

    spans = materialize(_extract_candidate_spans(matched, is_separator))
    return spans.unionByName(_find_spans_after_descriptors(spans, flagged))


def _find_spans_after_descriptors(spans: DataFrame, flagged: DataFrame) -> DataFrame:
    """Return the span suffixes that follow a descriptor, for headlines with uninformative capitalization.

    A descriptor is a word such as 'platform' that precedes names in other headlines.
    """

    def precedes_name(word: Column, pos: Column) -> Column:
        return _is_lower_case(word) & ~get("wording", pos + 1)

    preceding_words = flagged.filter("is_cased").select(
        explode(F.filter("words", precedes_name)).alias("word")
    )
    descriptors = (
        preceding_words.groupBy("word").count().filter(col("count") >= MIN_HEADLINES)
    )
    words = split("company_name", " ")
    tokens = spans.filter(~col("is_cased")).select(
        "*", posexplode(words).alias("at", "word")
    )
    matches = skew_join(
        tokens.withColumn("word", lower("word")),
        descriptors,
        ["word"],
        "left_semi",
        row_key=["headline"],
    )
    suffix = array_join(F.slice(words, col("at") + 2, size(words)), " ")
    return matches.withColumns(
        {"company_name": suffix, "key": _normalize_name(suffix)}
    ).select(*spans.columns)


def _count_non_subject_signals(records: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count the signals that each ``key`` is not a headline's subject, as ``doubts``.

    A signal is a match with a city or investor name, or a co-occurrence with a known company name.
    """
    with_subject = candidates.filter("is_known").select("headline")
    co_occurring = (
        candidates.filter(~col("is_known"))
        .join(with_subject, "headline", "left_semi")
        .select("key")
    )
    investors = records.select(
        explode(investor_list(col("investor_names"))).alias("name")
    ).distinct()
    cities = records.sparkSession.range(1).select(
        explode(lit(list(rules.CITIES))).alias("name")
    )
    non_company_keys = investors.union(cities).select(
        _normalize_name(col("name")).alias("key")
    )
    return materialize(
        co_occurring.union(non_company_keys)
        .groupBy("key")
        .agg(count("*").alias("doubts"))
    )
