"""The factorization machine on pairs of words. All texts are made up for the tests, the insults included."""

import numpy as np

from campaign_metrics.llm import toxicity

INSULTS = ["vermin", "filth", "stupid", "rotten"]
GROUPS = ["alphans", "betans", "gammans", "deltans"]
FILL = [f"filler{i:03d}" for i in range(200)]


def texts(seed, n):
    """Every insult and every group is as common in toxic texts as in others; only their pairs tell."""
    chance, found = np.random.default_rng(seed), []
    for _ in range(n):
        insult, group = chance.integers(4), chance.integers(4)
        words = [*chance.choice(FILL, 15), INSULTS[insult], GROUPS[group]]
        chance.shuffle(words)
        found.append((" ".join(words), int((insult + group) % 2 == 0)))
    return found


def test_pairs_of_ordinary_words_are_learned(spark):
    known, held_out = texts(1, 1200), texts(2, 400)
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(known + held_out)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, toxic) for i, (_, toxic) in enumerate(known)], "doc_id long, toxic int")
    machine = toxicity.train(docs, labels)
    scores = dict(toxicity.toxicity_scores(docs, machine).select("doc_id", "score").collect())
    right = [(scores[len(known) + i] >= 0.5) == bool(toxic) for i, (_, toxic) in enumerate(held_out)]
    assert np.mean(right) >= 0.95
