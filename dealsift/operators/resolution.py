"""Company entity resolution: extract the name from each headline and map typos to the canonical spelling.

Symmetric-delete matching avoids an all-pairs comparison. Names one edit apart become equal when a letter is deleted
from one or both, so an equi-join finds them. Matches per join key are bounded by a name's single-edit variants.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    least,
    left,
    length,
    lit,
    lower,
    max_by,
    posexplode_outer,
    sequence,
    struct,
    substr,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from dealsift.functions.names import INVESTOR_PLACEHOLDERS, investor_list
from dealsift.operators.headlines import extract_company_names
from dealsift.scaling import bloom
from dealsift.scaling.skew import skew_join
from dealsift.sources.scratch import materialize

# Shorter names are often one edit apart by chance, so they are merged only if they share an investor.
MIN_FUZZY_MATCH_LETTERS = 6


def resolve_company_names(records: DataFrame) -> DataFrame:
    """Map each distinct ``startup_name`` that names a company to its ``company_name`` and ``company`` key.

    The key ignores case, accents, punctuation, spacing and legal forms. A name with one deletion, insertion,
    substitution or transposition takes the key of its more frequent spelling. If both have investors but share none,
    this applies only to likely typos: the spelling occurs once and, for a substitution, the other occurs repeatedly.
    """
    names = materialize(extract_company_names(records))
    mentions = skew_join(
        records,
        names.select("startup_name", "key"),
        ["startup_name"],
        row_key=records.columns,
    )
    corrections = materialize(
        _find_spelling_corrections(materialize(_count_investor_mentions(mentions)))
    )
    # A typo may map to another typo, so follow a second hop to reach the canonical spelling.
    chained_corrections = skew_join(
        corrections,
        corrections.toDF("usual_key", "next_key"),
        ["usual_key"],
        "left",
        row_key=["key"],
    )
    names = skew_join(
        names,
        materialize(chained_corrections),
        ["key"],
        "left",
        row_key=["startup_name"],
    )
    company = coalesce("next_key", "usual_key", "key").alias("company")
    return materialize(names.select("startup_name", "company_name", company))


def resolve_companies(leads: DataFrame) -> DataFrame:
    """Return each lead's ``company`` key with that company's most frequent name, lead count and headline count.

    All four are null for a placeholder name. ``count(distinct company)`` gives the number of companies.
    """
    headlines = materialize(
        leads.groupBy("startup_name")
        .count()
        .join(resolve_company_names(leads), "startup_name")
    )
    spellings = headlines.groupBy("company", "company_name").agg(
        F.sum("count").alias("leads"), count("*").alias("headlines")
    )
    is_single_case = col("company_name").isin(
        lower("company_name"), upper("company_name")
    )
    companies = spellings.groupBy("company").agg(
        F.min(struct(-col("leads"), is_single_case, "company_name"))[
            "company_name"
        ].alias("company_name"),
        F.sum("leads").alias("company_leads"),
        F.sum("headlines").alias("company_headlines"),
    )
    resolved = skew_join(
        headlines.select("startup_name", "company"),
        companies,
        ["company"],
        row_key=["startup_name"],
    )
    with_company = skew_join(
        leads.select("id", "startup_name"),
        resolved,
        ["startup_name"],
        "left",
        row_key=["id"],
    )
    return with_company.select("id", "startup_name", *companies.columns)


def _count_investor_mentions(mentions: DataFrame) -> DataFrame:
    """Return one row per ``key`` and ``investor`` (null if none). ``count`` sums to the key's total mentions."""
    investors = investor_list(col("investor_names"), (*INVESTOR_PLACEHOLDERS, "n/a"))
    exploded = mentions.select(
        "key", posexplode_outer(investors).alias("at", "investor")
    )
    return exploded.groupBy("key", "investor").agg(
        count_if(zeroifnull("at") == 0).alias("count")
    )


def _find_spelling_corrections(investor_mentions: DataFrame) -> DataFrame:
    """Map each misspelled ``key`` to its correction, ``usual_key``."""
    spellings = investor_mentions.groupBy("key").agg(
        F.sum("count").alias("count"), (count("investor") > 0).alias("is_backed")
    )
    pairs = materialize(_find_single_edit_pairs(spellings))
    is_auto_accepted = col("is_plausible") & (
        length("usual_key") >= MIN_FUZZY_MATCH_LETTERS
    )
    investor_mentions = investor_mentions.select("key", "investor").dropna()
    join_key_hash = xxhash64("usual_key", "investor").alias("backing")
    typo_investors = skew_join(
        investor_mentions,
        pairs.filter(~is_auto_accepted),
        ["key"],
        row_key=["investor"],
    ).select("*", join_key_hash)
    canonical_investors = investor_mentions.toDF("usual_key", "investor").select(
        "*", join_key_hash
    )
    # Investor rows fan out to every similar name and few have a match, so apply a Bloom filter before the shuffle.
    confirmed = bloom.apply_bloom_filter(
        typo_investors, canonical_investors, "backing"
    ).join(canonical_investors, ["usual_key", "investor"], "left_semi")
    accepted = pairs.filter(is_auto_accepted).unionByName(
        confirmed.select(*pairs.columns)
    )
    return accepted.groupBy("key").agg(
        max_by("usual_key", struct("usual_count", "usual_key")).alias("usual_key")
    )


def _find_single_edit_pairs(spellings: DataFrame) -> DataFrame:
    """Pair each ``key`` with every more frequent ``usual_key`` one letter or transposition away. Digits must match."""

    def deleted_char(deletion: Column) -> Column:
        return when(deletion["at"] > 0, substr(deletion["key"], deletion["at"], lit(1)))

    def variant_hash(deletion: Column) -> Column:
        return xxhash64(
            concat(
                left(deletion["key"], deletion["at"] - 1),
                substr(deletion["key"], deletion["at"] + 1),
            )
        )

    deletion = col("gap")
    typo = col("slip")
    canonical = col("usual")
    # Position 0 means that no character is deleted.
    deletions = spellings.withColumn("at", explode(sequence(lit(0), length("key"))))
    deletions = deletions.select(struct("count", "key", "is_backed", "at").alias("gap"))
    deletions = materialize(
        deletions.filter((deletion["at"] == 0) | deleted_char(deletion).rlike(r"\p{L}"))
    )

    # Force a sort-merge join: deletion variants compress so well on disk that the optimizer would broadcast them.
    candidates = deletions.toDF("slip").join(
        deletions.toDF("usual").hint("merge"),
        variant_hash(typo) == variant_hash(canonical),
    )
    is_transposition = (F.abs(typo["at"] - canonical["at"]) == 1) & (
        deleted_char(typo) == deleted_char(canonical)
    )
    is_substitution = typo["at"] == canonical["at"]
    is_single_edit = (
        is_substitution | is_transposition | (least(typo["at"], canonical["at"]) == 0)
    )
    is_likely_typo = (typo["count"] == 1) & (
        ~is_substitution | (canonical["count"] > 1)
    )
    pairs = candidates.filter(
        (typo < canonical) & (typo["key"] != canonical["key"]) & is_single_edit
    )
    return pairs.select(
        typo["key"].alias("key"),
        canonical["key"].alias("usual_key"),
        canonical["count"].alias("usual_count"),
        (is_likely_typo | ~typo["is_backed"] | ~canonical["is_backed"]).alias(
            "is_plausible"
        ),
    ).distinct()
