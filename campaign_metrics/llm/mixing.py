"""Document rates that bring a collection's domains to target weights, with DataFrame functions only."""

from __future__ import annotations

import warnings
from math import log

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaign_metrics.llm.storage import stored, unused_name

WORD = r"[^\x20\x09-\x0D]+"
BINS = 16
# With a least rate, no kind of text is taken less often than this share of the mean in the domain that is to grow least.
LEAST_SHARE = 1 / 16
# The fit ends when every domain is this close to its target share, or when a step changes the shares by less than STILL.
CLOSE = 1e-3
STILL = 1e-5
# Shares that tell kinds of text apart, each from 0 to 1, and the number of words on a log scale.
FEATURES = {
    "symbols": r"[^\p{L}\p{N}\s.,;:'\"()-]+",
    "capitals": r"\p{Lu}{2,}",
    "numbers": r"\p{N}+",
    "stops": r"[.?!,;:]+",
    "lines": r"\n",
}


def surface_bins(docs: DataFrame) -> DataFrame:
    """``doc_id``, the number of ``tokens`` (words) and ``bins``: one bin number for each surface feature.

    The features are how often symbols, capitals, numbers, stops and line ends
    occur per word, the share of different words, and the length. A null text
    counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    counts = docs.select(
        "doc_id",
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
        *[F.regexp_count(text, F.lit(p)).alias(f"n_{k}") for k, p in FEATURES.items()],
    )
    tokens = F.size("words")
    bin_of = lambda share: F.least(F.floor(share * BINS), F.lit(BINS - 1)).cast("int")
    shares = [F.col(f"n_{k}") / F.greatest(tokens, F.lit(1)) for k in FEATURES]
    shares += [F.size(F.array_distinct("words")) / F.greatest(tokens, F.lit(1)), F.log2(tokens + F.lit(1)) / BINS]
    return counts.select("doc_id", tokens.cast("long").alias("tokens"), F.array(*map(bin_of, shares)).alias("bins"))


def domain_posteriors(binned: DataFrame, labelled: DataFrame, domains: list) -> DataFrame:
    """``binned`` with ``posterior``: the probability of each of ``domains``, in their order.

    A naive Bayes classifier counts the bins of all documents that ``labelled``
    (``doc_id``, ``domain``) names. Only its table of counts, whose size the
    numbers of features, bins and domains fix, comes to the driver. Without any
    labelled document all domains are equally likely.
    """
    known = labelled.where(F.col("domain").isin(domains)).select("doc_id", "domain").distinct()
    cells = binned.join(known, "doc_id").select("domain", F.posexplode("bins").alias("feature", "bin"))
    counted = {(r[0], r[1], r[2]): r[3] for r in cells.groupBy("domain", "feature", "bin").count().collect()}
    features = len(FEATURES) + 2
    sums = {d: sum(n for (domain, f, _), n in counted.items() if domain == d and f == 0) for d in domains}

    def log_likelihood(domain: object) -> Column:
        prior = log((sums[domain] + 1) / (sum(sums.values()) + len(domains)))
        seen = lambda f, b: log((counted.get((domain, f, b), 0) + 1) / (sums[domain] + BINS))
        tables = [F.array(*[F.lit(seen(f, b)) for b in range(BINS)]) for f in range(features)]
        return sum((F.get(t, F.get("bins", F.lit(f))) for f, t in enumerate(tables)), F.lit(prior))

    scored = binned.withColumn("logs", F.array(*map(log_likelihood, domains)))
    odds = F.transform("logs", lambda x: F.exp(x - F.array_max("logs")))
    total = F.aggregate("odds", F.lit(0.0), lambda a, b: a + b)
    return scored.withColumn("odds", odds).withColumn("posterior", F.transform("odds", lambda x: x / total)).drop(
        "logs", "odds"
    )


def fitted_rates(
    profiles: DataFrame, weights: list[float], scale: float | None, steps: int, least_rate: float
) -> DataFrame:
    """``profiles`` (``posterior``, ``tokens``) with the ``rate`` that least squares gives to each.

    Minimises the squared errors of the expected domain totals over rates of
    zero or more, by projected gradient steps from ``scale``. Errors are weighed
    by how far the domains overlap in the documents whose rates can still fall,
    so that few steps do even where posteriors are alike. Each step is one
    aggregation over all profiles; only some numbers per pair of domains reach
    the driver. Steps end once the targets are met. If no rates meet them, or
    ``steps`` is too low, a warning tells the shares reached.

    The rates are proportional to ``scale``, so raising all of them until the
    smallest is ``least_rate`` leaves the domains' shares as fitted.
    """
    domains = range(len(weights))
    share = lambda k: F.get("posterior", F.lit(k))

    def sums(rated: DataFrame, bound: float) -> tuple[np.ndarray, np.ndarray]:
        """Expected tokens of each domain, and of each pair of domains where the rate is above ``bound``."""
        free = F.when(F.col("rate") > bound, F.col("tokens")).otherwise(0)
        pairs = [F.sum(free * share(j) * share(k)) for j in domains for k in domains]
        found = rated.agg(*[F.sum(F.col("rate") * F.col("tokens") * share(k)) for k in domains], *pairs).first()
        found = np.array([x or 0.0 for x in found], float)
        return found[: len(weights)], found[len(weights) :].reshape(len(weights), -1)

    have = sums(profiles.withColumn("rate", F.lit(1.0)), 0.0)[0].tolist()
    total = sum(have) or 1.0
    targets = [w / sum(weights) for w in weights]
    shares = [max(x / total, 1e-9) for x in have]
    unshrunk = max([s / t for s, t in zip(shares, targets) if t > 0])
    if scale is None:
        scale = unshrunk
    bound = LEAST_SHARE * scale / unshrunk if least_rate > 0 else 0.0
    rated = profiles.withColumn("rate", F.lit(float(scale)))
    wanted = scale * total * np.array(targets)
    got, overlap = sums(rated, bound)
    moved, step = np.inf, 0
    while any(have) and abs(got - wanted).max() > CLOSE * scale * total:
        if step == steps or moved < STILL * scale * total:
            reached = ", ".join(f"{x:.3f}" for x in got / got.sum())
            warnings.warn(f"after {step} steps the domains' shares of all tokens are {reached}, not their targets")
            break
        slope = np.linalg.pinv(overlap, rcond=1e-9) @ (got - wanted)
        change = sum((share(k) * float(x) for k, x in enumerate(slope)), F.lit(0.0))
        rated = stored(rated.withColumn("rate", F.greatest(F.lit(bound), F.col("rate") - change)))
        last, (got, overlap) = got, sums(rated, bound)
        moved, step = abs(got - last).max(), step + 1
    smallest = rated.agg(F.min("rate")).first()[0] if least_rate > 0 else None
    if smallest is not None and smallest < least_rate:
        raised = F.greatest(F.lit(float(least_rate)), F.col("rate") * (least_rate / smallest))
        rated = rated.withColumn("rate", raised)
    return rated


def mixing_rates(
    docs: DataFrame,
    labelled: DataFrame,
    weights: dict,
    scale: float | None = None,
    steps: int = 50,
    least_rate: float = 0.0,
) -> DataFrame:
    """How often to take each document so that the domains' tokens match ``weights``.

    Returns ``doc_id``, ``tokens``, ``posterior`` (one probability per domain,
    in the order of ``weights``) and ``rate``, one row per row of ``docs``.
    ``labelled`` (``doc_id``, ``domain``) holds known domains of some documents;
    all documents, the labelled ones too, count towards every domain by their
    posterior. The expected tokens after mixing are ``scale`` times those of
    ``docs``; by default just so many that no domain has to shrink. Single
    documents can still get less than 1; ``least_rate`` raises the scale until
    none gets less than that.

    Documents with equal posteriors share a rate, so the fit runs over the
    different posteriors, of which there are as many as combinations of bins
    that occur, whatever the number of documents. Empty texts have no tokens
    but get a rate. An empty collection gives an empty result.
    """
    binned = stored(surface_bins(docs))
    scored = stored(domain_posteriors(binned, labelled, list(weights)))
    profiles = stored(scored.groupBy("bins", "posterior").agg(F.sum("tokens").alias("tokens")))
    rates = fitted_rates(profiles, list(weights.values()), scale, steps, least_rate)
    return scored.join(rates.select("bins", "rate"), "bins").select("doc_id", "tokens", "posterior", "rate")


def mix(docs: DataFrame, labelled: DataFrame, weights: dict, seed: int = 0, **options: float) -> DataFrame:
    """``docs`` with every document repeated by its rate: the whole part surely, the rest by a fixed draw.

    The draw hashes the id, so a rerun takes the same documents. Columns stay as they are.
    """
    rates = mixing_rates(docs, labelled, weights, **options).groupBy("doc_id").agg(F.max("rate").alias("rate"))
    key, rate, copy = (unused_name(docs, c) for c in ("mixed_id", "rate", "copy"))
    # Joined in the same way at every size, so that small runs show what large ones need.
    rates = stored(rates).toDF(key, rate).hint("merge")
    joined = docs.join(rates, docs["doc_id"].eqNullSafe(F.col(key)))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 20)) / (1 << 20)
    copies = (F.floor(rate) + (draw < F.col(rate) - F.floor(rate)).cast("long")).cast("int")
    return joined.withColumn(copy, F.explode(F.array_repeat(F.lit(1), copies))).select(*docs.columns)
