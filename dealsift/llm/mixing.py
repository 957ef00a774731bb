"""Mixes a corpus to target weights per domain when a document's domain is only probable. Built-in functions only.

A naive Bayes classifier, fitted on a labelled table, gives each document a posterior over the domains, and the
document's tokens count towards the domains in those proportions. Projected gradient descent then finds a rate for
every document, so that the expected tokens of each domain meet its target in the least-squares sense.
"""

import logging
import math
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    lower,
    map_from_arrays,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    shiftrightunsigned,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from dealsift.llm.corpus import labelled_sample, text_bytes, working_space
from dealsift.scaling import bloom
from dealsift.sources.scratch import materialize

MAX_TRAINING_ROWS = 10_000
# Words are hashed into this many features, which bounds the classifier that is broadcast.
FEATURES = 2**15
SMOOTHING = 0.5
MAX_STEPS, STEPS_PER_WRITE = 1000, 10
# Descent has converged when every domain is this close to its target, or moves this little in a step.
TOLERANCE = 1e-5
# A domain that ends further from its target than this is reported in the log.
MAX_QUIET_RESIDUAL = 1e-3

log = logging.getLogger(__name__)


class ConvergenceError(RuntimeError):
    """The descent has used up its steps."""


class FittedRates(NamedTuple):
    """The memberships with their ``rate``, and per domain the expected tokens less the target."""

    rated: DataFrame
    residuals: list[float]


class DomainClassifier(NamedTuple):
    """Log priors per domain, and a table with each feature's log-likelihood in domain ``i`` as ``weights[i]``."""

    log_priors: list[float]
    features: DataFrame

    def memberships(self, docs: DataFrame) -> DataFrame:
        """``(key, repeats, n_tokens, posterior)`` per distinct id and text. Only these narrow rows are shuffled.

        Naive Bayes takes words for independent evidence and is far too sure of long texts, so a text's
        log-likelihood is divided by the square root of its length.
        """
        domains = range(len(self.log_priors))
        keyed = docs.select(_document_join_key().alias("key"), "text").select(
            "key.*", "text"
        )
        words = keyed.select(
            "doc_id",
            "text_hash",
            posexplode_outer(_words("text")).alias("place", "word"),
        )
        weighted = words.withColumn("feature", _feature_index("word")).join(
            broadcast(self.features), "feature", "left"
        )
        repeats = count_if(coalesce("place", lit(0)) == 0)
        totals = weighted.groupBy("doc_id", "text_hash").agg(
            repeats.alias("repeats"),
            (F.count("word") / repeats).cast("long").alias("n_tokens"),
            array(
                *[F.sum(col("weights")[domain]) / repeats for domain in domains]
            ).alias("evidence"),
        )
        temper = sqrt(greatest("n_tokens", lit(1)))
        logits = zip_with(
            lit(self.log_priors),
            "evidence",
            lambda prior, seen: prior + zeroifnull(seen) / temper,
        )
        odds = totals.withColumn("logits", logits)
        odds = odds.withColumn(
            "odds", transform("logits", lambda logit: exp(logit - array_max("logits")))
        )
        odds = odds.withColumn("all_odds", _array_sum(col("odds")))
        posterior = transform("odds", lambda value: value / col("all_odds")).alias(
            "posterior"
        )
        return odds.select(
            struct("doc_id", "text_hash").alias("key"), "repeats", "n_tokens", posterior
        )


def fit_domain_classifier(examples: DataFrame, domains: int) -> DomainClassifier:
    """Multinomial naive Bayes from ``(label, text)``, with labels from 0 to ``domains - 1``.

    A domain without examples is never predicted. Without any examples, everything belongs to the last domain.
    """
    sizes = dict(examples.groupBy("label").count().collect()) or {domains - 1: 1}
    words = examples.select("label", explode(_words("text")).alias("word"))
    per_domain = array(*[count_if(col("label") == domain) for domain in range(domains)])
    counts = materialize(
        words.groupBy(_feature_index("word").alias("feature")).agg(
            per_domain.alias("counts")
        )
    )
    totals = counts.agg(
        *[zeroifnull(F.sum(col("counts")[domain])) for domain in range(domains)]
    ).first()
    smoothed_totals = lit([total + SMOOTHING * FEATURES for total in totals])
    weights = zip_with(
        "counts",
        smoothed_totals,
        lambda count, total: F.log((count + SMOOTHING) / total),
    )
    log_priors = [
        math.log(sizes[domain]) if domain in sizes else -math.inf
        for domain in range(domains)
    ]
    return DomainClassifier(
        log_priors, counts.select("feature", weights.alias("weights"))
    )


def fit_rates(
    memberships: DataFrame, targets: Sequence[float], max_steps: int = MAX_STEPS
) -> FittedRates:
    """Find rates of 0 or more, with no upper bound, that bring each domain's tokens as near its target as can be.

    A domain's squared error is divided by the greater of its target and its tokens. Rates start at 1. A step is one
    aggregation, which returns a number per domain. It moves every rate against its gradient, by the document's own
    safe step size, and raises it to 0 if need be. Nesterov's momentum is dropped whenever the error rises.
    ``memberships`` is read many times. Raises ``NotConverged`` after ``max_steps``.
    """

    def weighted(values: Sequence[float]) -> Column:
        return sum(
            col("posterior")[domain] * (value / scales[domain])
            for domain, value in enumerate(values)
        )

    def less_targets(tokens: Sequence[float]) -> list[float]:
        return [total - target for total, target in zip(tokens, targets)]

    def is_negligible(differences: Iterable[float]) -> bool:
        return all(
            abs(difference) <= TOLERANCE * scale
            for difference, scale in zip(differences, scales)
        )

    def error(tokens: Sequence[float]) -> float:
        return sum(
            residual**2 / scale for residual, scale in zip(less_targets(tokens), scales)
        )

    before = totals = _expected_domain_tokens(memberships, lit(1.0), len(targets))
    scales = [max(total, target, 1.0) for total, target in zip(totals, targets)]
    step_size = zeroifnull(try_divide(lit(1.0), weighted(totals)))
    rated = memberships.withColumns(
        {"rate": lit(1.0), "_before": lit(1.0), "_step_size": step_size}
    )
    streak = 0
    for step in range(1, max_steps + 1):
        momentum = streak / (streak + 3)
        gradient = weighted(
            less_targets(
                [new + momentum * (new - old) for new, old in zip(totals, before)]
            )
        )
        moved = (
            (1 + momentum) * col("rate")
            - momentum * col("_before")
            - col("_step_size") * gradient
        )
        rated = rated.withColumns(
            {"rate": greatest(moved, lit(0.0)), "_before": col("rate")}
        )
        if step % STEPS_PER_WRITE == 0:
            rated = materialize(rated)
        before, totals = totals, _expected_domain_tokens(
            rated, col("rate"), len(targets)
        )
        has_stalled = is_negligible(new - old for new, old in zip(totals, before))
        if is_negligible(less_targets(totals)) or has_stalled and not momentum:
            return FittedRates(
                rated.drop("_before", "_step_size"), less_targets(totals)
            )
        streak = 0 if has_stalled or error(totals) > error(before) else streak + 1
    raise ConvergenceError(
        f"After {max_steps} steps the domains still miss their targets by {less_targets(totals)}."
    )


def plan_mixture(
    docs: DataFrame,
    labels: DataFrame,
    weights: Mapping[str, float],
    scale: float = 1.0,
    max_training_rows: int = MAX_TRAINING_ROWS,
    seed: int = 0,
) -> DataFrame:
    """How often to use each document so that the domains' tokens are in the proportions of ``weights``.

    ``labels`` (``doc_id``, ``label``) names the domain of some documents, and a sample of at most
    ``max_training_rows`` of them fits the classifier. Tokens are the words of the whole text, and the mixture has
    ``scale`` times as many as the corpus. Labels that ``weights`` lacks form the domain ``""``, which keeps its share,
    and the weight of a domain without tokens goes to the others. Without labels every rate is ``scale``.

    There is one row per distinct id and text: ``doc_id``, ``text_hash``, ``repeats`` (its input rows, which all count),
    ``n_tokens``, ``posterior`` (a map), ``rate``, and ``copies``, the rate rounded up or down by a hash. A null or
    empty text has no tokens and the priors as its posterior. Other columns are ignored; no rows give no rows.

    Rates have no upper bound, so a small domain is repeated as often as its target takes. A target can be missed only
    if no document is purely enough of its domain. ``residuals``, the same map in every row, has each domain's expected
    tokens less its target, and a miss is logged.
    """
    if (
        "" in weights
        or min(weights.values(), default=-1) < 0
        or not sum(weights.values())
        or scale <= 0
    ):
        raise ValueError(
            "Domains need names, weights must not be negative or all 0, and the scale must be positive."
        )
    domains = [*weights, ""]
    # Position 0 stands for a label that is not in the list, and so becomes the last domain.
    number = pmod(
        array_position(lit(list(weights)), col("label").cast("string")) - 1,
        lit(len(domains)),
    )
    with working_space(docs.sparkSession) as keep:
        examples = materialize(
            labelled_sample(docs, labels, max_training_rows).withColumn("label", number)
        )
        memberships = materialize(
            fit_domain_classifier(examples, len(domains)).memberships(docs)
        )
        *named, others = _expected_domain_tokens(memberships, lit(1.0), len(domains))
        shares = [
            weight * (tokens > 0) for weight, tokens in zip(weights.values(), named)
        ]
        targets = [sum(named) * share / (sum(shares) or 1) for share in shares] + [
            others
        ]
        rated, residuals = fit_rates(
            memberships, [scale * target for target in targets]
        )
        for domain, residual, target in zip(domains, residuals, targets):
            if abs(residual) > MAX_QUIET_RESIDUAL * max(scale * target, 1):
                log.warning(
                    "Domain %r misses its target of %.0f tokens by %+.0f.",
                    domain,
                    scale * target,
                    residual,
                )
        missed = map_from_arrays(lit(domains), lit(residuals)).alias("residuals")
        draw = shiftrightunsigned(xxhash64(lit(seed), "key"), 11) / 2.0**53
        posterior = map_from_arrays(lit(domains), "posterior").alias("posterior")
        copies = floor(col("rate") + draw).cast("int").alias("copies")
        return keep(
            rated.select(
                "key.*", "repeats", "n_tokens", posterior, "rate", copies, missed
            )
        )


def apply_mixture(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Each row of ``docs``, with all its columns, as many times as the ``copies`` in its plan say.

    Nearly all rows that are used just once stay where they are: only those that a Bloom filter of the others lets
    through are joined with the plan.
    """
    changes = plan.filter(col("copies") != 1).select(
        struct("doc_id", "text_hash").alias("key"), "copies"
    )
    doubtful, once = bloom.split(
        docs.select(_document_join_key().alias("key"), struct("*").alias("row")),
        changes,
        "key",
    )
    copies = explode(array_repeat(lit(0), coalesce("copies", lit(1))))
    repeated = doubtful.join(changes.hint("merge"), "key", "left").select("row", copies)
    return once.select("row.*").union(repeated.select("row.*"))


def _document_join_key() -> Column:
    return struct(
        col("doc_id").alias("doc_id"), xxhash64(text_bytes()).alias("text_hash")
    )


def _words(text: str) -> Column:
    return regexp_extract_all(lower(text), lit(r"\S+"), 0)


def _feature_index(word: str) -> Column:
    return when(isnotnull(word), pmod(xxhash64(word), lit(FEATURES)))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _expected_domain_tokens(
    memberships: DataFrame, rate: Column, domains: int
) -> list[float]:
    """The expected tokens of each domain when the documents are used at that rate."""
    used = memberships.select(
        "posterior", (rate * col("repeats") * col("n_tokens")).alias("tokens")
    )
    sums = used.agg(
        *[F.sum(col("tokens") * col("posterior")[domain]) for domain in range(domains)]
    ).first()
    return [total or 0.0 for total in sums]
