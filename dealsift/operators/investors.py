"""Investor portfolios and the co-investment graph. Names are compared in lowercase."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from dealsift.functions.names import INVESTOR_PLACEHOLDERS, investor_list
from dealsift.functions.numbers import zero_if_null
from dealsift.operators.trends import sector_or_other
from dealsift.scaling.graphs import symmetrize_edges, label_clusters, page_rank
from dealsift.scaling.pairs import weighted_pairs
from dealsift.scaling.skew import skew_join
from dealsift.sources.scratch import materialize

MIN_SYNDICATE_DEALS = 3
INFLUENCE_STEPS, INFLUENCE_DAMPING = 20, 0.85
FREQUENT_SHARE = 0.0015


def explode_investors(leads: DataFrame) -> DataFrame:
    """Return one row per lead and ``investor``, with its zero-based position in the investor list as ``nth``."""
    return leads.select(
        "*", posexplode(investor_list(col("investor_names"))).alias("nth", "investor")
    )


def summarize_portfolios(leads: DataFrame) -> DataFrame:
    """Aggregate each investor's deal count, deals where it is listed first, funding, sectors and active period."""
    by_sector = (
        explode_investors(leads)
        .groupBy("investor", sector_or_other())
        .agg(
            count("*").alias("deals"),
            count_if(col("nth") == 0).alias("first_named"),
            F.sum("funding_amount_usd_mn").alias("funding"),
            F.min("date_published").alias("first_deal"),
            F.max("date_published").alias("last_deal"),
        )
    )
    return by_sector.groupBy("investor").agg(
        F.sum("deals").alias("deals"),
        F.sum("first_named").alias("first_named"),
        zero_if_null(F.sum("funding")).alias("total_funding"),
        count("*").alias("sectors"),
        F.min(struct(-col("deals"), "sector"))["sector"].alias("top_sector"),
        F.min("first_deal").alias("first_deal"),
        F.max("last_deal").alias("last_deal"),
    )


def build_co_investment_edges(leads: DataFrame) -> DataFrame:
    """Build one edge per investor pair ``a < b``, weighted by ``shared_deals`` and ``shared_funding``."""
    deals = leads.select(
        investor_list(col("investor_names")).alias("investors"),
        lit(1).alias("shared_deals"),
        zero_if_null("funding_amount_usd_mn").alias("shared_funding"),
    )
    weights = ["shared_deals", "shared_funding"]
    return (
        weighted_pairs(deals, "investors", weights)
        .groupBy("a", "b")
        .agg(*[F.sum(w).alias(w) for w in weights])
    )


def compute_co_investor_overlap(leads: DataFrame) -> DataFrame:
    """Return each co-investor pair's shared deals and ``overlap``, the Jaccard similarity of their deal sets."""
    deal_counts = materialize(explode_investors(leads).groupBy("investor").count())
    pairs = materialize(build_co_investment_edges(leads))
    for side, other_side in ("ab", "ba"):
        pairs = skew_join(
            pairs, deal_counts.toDF(side, f"deals_{side}"), [side], row_key=[other_side]
        )
    union_size = col("deals_a") + col("deals_b") - col("shared_deals")
    names = col("a").alias("investor_a"), col("b").alias("investor_b")
    return pairs.select(
        *names,
        "shared_deals",
        "shared_funding",
        (col("shared_deals") / union_size).alias("overlap"),
    )


def find_syndicates(
    leads: DataFrame, min_deals: int = MIN_SYNDICATE_DEALS
) -> DataFrame:
    """Assign each investor to a syndicate: a connected component of repeat co-investors, named after its first member.

    Investors with fewer than ``min_deals`` deals cannot have an edge, so they are dropped before pairs are generated.
    """
    mentions = explode_investors(leads).select("id", col("investor").alias("node"))
    deal_counts = materialize(mentions.groupBy("node").count())
    active = skew_join(
        mentions,
        deal_counts.filter(col("count") >= min_deals),
        ["node"],
        "left_semi",
        row_key=["id"],
    )
    deals = active.groupBy("id").agg(
        collect_list("node").alias("investors"), lit(1).alias("deals")
    )
    pairs = (
        weighted_pairs(deals, "investors", ["deals"])
        .groupBy("a", "b")
        .agg(F.sum("deals").alias("deals"))
    )
    edges = materialize(pairs.filter(col("deals") >= min_deals).select("a", "b"))
    adjacency = symmetrize_edges(edges).unionByName(
        deal_counts.select("node"), allowMissingColumns=True
    )
    investors = adjacency.groupBy(col("node").alias("investor")).agg(
        count("partner").alias("links")
    )
    clustered = label_clusters(investors, "investor", edges, "investor")
    return clustered.select(
        "investor",
        col("cluster_id").alias("syndicate"),
        col("cluster_size").alias("members"),
        "links",
    )


def compute_investor_pagerank(
    leads: DataFrame, iterations: int = INFLUENCE_STEPS
) -> DataFrame:
    """Return the degree and PageRank, weighted by shared deals, of each investor that has co-investors."""
    groups = leads.select(
        sort_array(investor_list(col("investor_names"))).alias("members")
    )
    groups = materialize(
        groups.filter(size("members") > 1)
        .groupBy("members")
        .agg(count("*").alias("weight"))
    )
    edges = weighted_pairs(groups, "members", ["weight"]).select("a", "b").distinct()
    degrees = symmetrize_edges(edges).groupBy("node").agg(count("*").alias("partners"))
    ranks = degrees.join(page_rank(groups, iterations, INFLUENCE_DAMPING), "node")
    return ranks.select(
        col("node").alias("investor"), "partners", col("rank").alias("influence")
    )


def find_frequent_investors(
    records: DataFrame, min_share: float = FREQUENT_SHARE
) -> DataFrame:
    """Find investors with roughly ``min_share`` or more of all mentions, using a fixed-size top-k sketch.

    The sketch is sized so that the count error is at most a tenth of ``min_share`` of all mentions. Names are not
    shuffled: each task emits a single sketch.
    """
    names = investor_list(col("investor_names"), (*INVESTOR_PLACEHOLDERS, "n/a"))
    top_k = lit(math.ceil(2 / min_share))
    max_tracked = lit(math.ceil(30 / min_share))
    sketch = records.select(explode(names).alias("investor")).agg(
        call_function("approx_top_k", col("investor"), top_k, max_tracked).alias("top"),
        count("*").alias("total_mentions"),
    )
    estimates = sketch.select(
        inline("top").alias("investor", "mentions"), "total_mentions"
    )
    return estimates.filter(col("mentions") >= min_share * col("total_mentions"))
