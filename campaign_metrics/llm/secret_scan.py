"""Secrets in texts, by patterns and by character models, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaign_metrics.llm.storage import stored

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_LENGTH = 8
# Kinds in the order in which spans with the same start are listed. Runs of one kind of
# character are taken whole, so a least length in the pattern drops exactly the short ones.
PATTERNS = {"assign": ASSIGN, "access": r"AKIA[A-Z0-9]{12,}", "hex": r"[0-9a-f]{32,}"}
KINDS = [*PATTERNS, "random"]
# Strings that the character models judge: long runs of the characters that keys are written in.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}={0,2}"
# A word stands by itself; pieces of longer strings, which may be keys, don't count.
WORD = r"(?<![\p{L}\p{N}+/_=.-])[a-z]{3,19}+(?![\p{L}\p{N}+/_=-])"
# The models tell ASCII characters apart, so the table of all transitions has a fixed size.
CODES = 128
# How much the kinds of neighbouring characters count beside the characters themselves.
KINDS_SHARE = 0.5
PIECES = "array<struct<rank:int,i:int,before:int,value:string>>"
SPANS = "array<struct<start:int,rank:int,finish:int,value:string>>"


def _pieces(text: str, pattern: str, rank: int) -> Column:
    """The matches of ``pattern``, each with its number and the length of the text since the one before."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    before = F.transform(F.split(text, pattern, -1), F.length)
    piece = lambda p, i: F.struct(F.lit(rank).alias("rank"), i.alias("i"), p["before"].alias("before"), p["value"].alias("value"))
    pieces = F.transform(F.slice(F.arrays_zip(before.alias("before"), found.alias("value")), F.lit(1), F.size(found)), piece)
    return F.when(F.size(found) > 0, pieces).otherwise(F.array().cast(PIECES))


def located(docs: DataFrame) -> DataFrame:
    """Pattern matches (``base``) and the strings left to judge (``candidate``), one per row with its place.

    Places are running sums over the pieces of a text, so the time grows with its length. Strings that overlap a
    pattern match are neither; a text without any match keeps one row. ``row`` tells rows of ``docs`` apart. Offsets
    count code points.
    """
    patterns = [*PATTERNS.values(), CANDIDATE]
    texts = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    pieces = texts.select("doc_id", "row", F.inline_outer(F.concat(*[_pieces("text", p, i) for i, p in enumerate(patterns)])))
    length = F.length("value")
    finish = F.sum(F.col("before") + length).over(Window.partitionBy("row", "rank").orderBy("i")).cast("int")
    spans = pieces.withColumn("finish", finish).withColumn("start", F.col("finish") - length)
    short = (F.col("rank") == 0) & (F.length(F.regexp_extract("value", ASSIGN, 2)) < ASSIGNED_LENGTH)
    spans = spans.withColumn("base", F.coalesce((F.col("rank") < len(PATTERNS)) & ~short, F.lit(False)))
    onward, back = Window.partitionBy("row").orderBy("start", "rank"), Window.partitionBy("row").orderBy(F.desc("start"), F.desc("rank"))
    reached, next_start = F.max(F.when(F.col("base"), F.col("finish"))), F.min(F.when(F.col("base"), F.col("start")))
    free = F.coalesce(reached.over(onward) <= F.col("start"), F.lit(True)) & F.coalesce(
        next_start.over(back) >= F.col("finish"), F.lit(True)
    )
    # A key has two kinds of letters and digits at least.
    mixed = sum(F.col("value").rlike(kind).cast("int") for kind in ("[0-9]", "[A-Z]", "[a-z]")) > 1
    candidate = F.coalesce((F.col("rank") == len(PATTERNS)) & mixed & free, F.lit(False))
    return spans.select("doc_id", "row", "start", "rank", "finish", "value", "base", candidate.alias("candidate"))


def frequent_words(docs: DataFrame, least_texts: int) -> DataFrame:
    """The words in lower case (``word``) that at least ``least_texts`` texts use."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))
    counts = docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("texts"))
    return counts.where(F.col("texts") >= least_texts).select("word")


def labelled_samples(found: DataFrame, words: DataFrame) -> DataFrame:
    """Strings to learn from, as (``value``, ``secret``), all of a kind that is known beforehand.

    Secrets are the pattern matches, of assignments only the value, and a
    digest of every word in base 64, which is as random as a key. Ordinary
    strings are long identifiers made of ``words`` and numbers in the usual
    spellings. A first-order model sees only neighbouring characters, so a word
    joined to itself tells as much as one joined to others. Candidates are never
    learned from, however many there are. Equal strings count once.
    """
    bare = F.when(F.col("rank") == 0, F.regexp_extract("value", ASSIGN, 2)).otherwise(F.col("value"))
    matches = found.where("base").select(bare.alias("value"), F.lit(True).alias("secret")).distinct()
    word, number = F.col("word"), F.pmod(F.xxhash64("word"), F.lit(10**6)).cast("string")
    snake, kebab, path = (F.concat_ws(mark, word, word, number, number, word) for mark in "_-/")
    named = F.concat(word, F.initcap("word"), F.initcap("word"))
    camel, capitals = F.concat_ws("_", named, F.concat(named, number)), F.upper(snake)
    random = F.base64(F.unhex(F.sha2("word", 256)))
    known = [(F.concat_ws("_", snake, kebab, path, camel, capitals), False), (random, True)]
    samples = F.array(*[F.struct(value.alias("value"), F.lit(secret).alias("secret")) for value, secret in known])
    return matches.union(words.select(F.inline(samples)))


def _codes(text: str) -> Column:
    """The characters of ``text`` as numbers below ``CODES``."""
    return F.transform(F.split(text, ""), lambda c: F.ascii(c) % CODES)


def _kind(code: Column) -> Column:
    """Digits, capitals, small letters and other characters, as 0 to 3."""
    between = lambda a, b: code.between(ord(a), ord(b))
    return F.when(between("0", "9"), 0).when(between("A", "Z"), 1).when(between("a", "z"), 2).otherwise(3)


def character_models(samples: DataFrame) -> DataFrame:
    """One row with the log-likelihood ratio of every character transition (``ratios``), secrets over others.

    Two first-order Markov models are counted, one per label. Each is smoothed
    with its own transitions between kinds of characters, so that a change from
    capital to digit that no sample has still tells something. Without samples
    all ratios are zero.
    """
    codes = samples.where(F.length("value") > 1).select("secret", _codes("value").alias("codes"))
    pairs = F.zip_with(F.slice("codes", F.lit(1), F.size("codes") - 1), F.slice("codes", F.lit(2), F.size("codes")), lambda a, b: a * CODES + b)
    counts = codes.select("secret", F.explode(pairs).alias("id")).groupBy("id").agg(
        F.count_if("secret").alias("random"), F.count_if(~F.col("secret")).alias("ordinary")
    )
    every = samples.sparkSession.range(CODES * CODES).join(F.broadcast(counts), "id", "left").fillna(0)
    first, second = F.floor(F.col("id") / CODES), F.col("id") % CODES
    every = every.select("*", first.alias("first"), _kind(first).alias("from"), _kind(second).alias("to"))

    def chance(label: str) -> Column:
        total = lambda *keys: F.sum(label).over(Window.partitionBy(*keys))
        alike = F.count(F.lit(1)).over(Window.partitionBy("first", "to"))
        kinds = (total("from", "to") + 1) / (total("from") + 4) / alike
        seen = F.coalesce(F.try_divide(F.col(label), total("first")), kinds)
        return (1 - KINDS_SHARE) * seen + KINDS_SHARE * kinds

    ratios = every.select("id", F.log(chance("random") / chance("ordinary")).alias("ratio"))
    return ratios.agg(F.array_sort(F.collect_list(F.struct("id", "ratio")))["ratio"].alias("ratios"))


def find_secrets(
    docs: DataFrame, samples: DataFrame | None = None, least_ratio: float = 5.0, least_texts: int = 5
) -> DataFrame:
    """Secrets in every text: ``doc_id`` and ``spans``, an array of (start, rank, finish, value).

    ``rank`` is the position in ``KINDS``: three kinds follow patterns, and
    ``random`` marks other long strings that the model of random strings
    explains better than the model of ordinary identifiers, by a log-likelihood
    ratio of more than ``least_ratio``. The models learn from ``samples``
    (``value``, ``secret``) or, without them, from what the patterns found and
    from the words that at least ``least_texts`` texts use.

    There is one row per row of ``docs``; null and empty texts have no spans.
    """
    found = stored(located(docs))
    if samples is None:
        samples = labelled_samples(found, frequent_words(docs, least_texts))
    models = stored(character_models(samples)).scalar()
    rows = found.withColumn("ratios", F.when(F.col("candidate"), models))

    def step(seen: Column, code: Column) -> Column:
        ratio = F.when(seen["last"] >= 0, F.get("ratios", seen["last"] * CODES + code)).otherwise(0.0)
        return F.struct(code.alias("last"), (seen["total"] + ratio).alias("total"))

    start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("total"))
    random = F.when(F.col("candidate"), F.aggregate(_codes("value"), start, step, lambda seen: seen["total"]) > least_ratio)
    kept = F.when(F.col("base") | F.coalesce(random, F.lit(False)), F.struct("start", "rank", "finish", "value"))
    spans = F.sort_array(F.collect_list(kept)).cast(SPANS).alias("spans")
    return rows.groupBy("row").agg(F.first("doc_id").alias("doc_id"), spans).drop("row")


def redact_secrets(docs: DataFrame, spans: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every string that ``spans`` found for their ``doc_id`` replaced by ``mark``."""
    values = spans.where(F.size("spans") > 0).groupBy(F.col("doc_id").alias("id"))
    values = values.agg(F.array_distinct(F.flatten(F.collect_list("spans.value"))).alias("values")).alias("found")
    joined = docs.alias("docs").join(values, F.col("docs.doc_id") == F.col("found.id"), "left")
    none = F.array().cast("array<string>")
    clean = F.aggregate(F.coalesce("found.values", none), F.col("docs.text"), lambda t, v: F.replace(t, v, F.lit(mark)))
    return joined.select(*[clean.alias(c) if c == "text" else F.col(f"docs.`{c}`") for c in docs.columns])
