"""Which strings count as secrets. All credentials are random strings made for the tests."""

import base64
import random
import time

from campaign_metrics.llm.secret_scan import KINDS, find_secrets, redact_secrets

WORDS = "river stone house light water under green small garden winter market letter bridge silver summer forest".split()
ORDINARY = [
    "-" * 40,
    "=" * 30 + "_" * 30,
    "AbstractSingletonProxyFactoryBean",
    "application/x-www-form-urlencoded",
    "application/vnd-openxmlformats-officedocument/wordprocessingml",
    "river_stone_house_light_2024_water",
    "assets/images/garden/winter/2023/market",
]


def keys(seed, n):
    chance = random.Random(seed)
    return [base64.b64encode(chance.randbytes(24)).decode() for _ in range(n)]


def prose(seed):
    return " ".join(random.Random(seed).choices(WORDS, k=60))


def test_keys_are_found_and_ordinary_strings_left_alone(spark):
    made, plain = keys(1, 60), ORDINARY
    texts = [f"{prose(i)} {k} {prose(-i)}" for i, k in enumerate(made)] + [f"{prose(i)} {s} end" for i, s in enumerate(plain)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [s.value for s in r.spans if KINDS[s.rank] == "random"] for r in find_secrets(docs).collect()}
    assert sum(found[i] == [k] for i, k in enumerate(made)) >= 0.95 * len(made)
    assert not any(found[len(made) + i] for i in range(len(plain)))


def test_time_grows_with_the_length_of_a_text(spark):
    chance, taken = random.Random(4), []
    for size in (20_000, 60_000, 120_000):
        text = " ".join(f"{chance.getrandbits(160):040x}" for _ in range(size // 2)) + " " + "Ab1" * size
        began = time.perf_counter()
        (row,) = find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
        taken.append(time.perf_counter() - began)
        assert len([s for s in row.spans if KINDS[s.rank] == "hex"]) == size // 2
    assert taken[2] < 4 * taken[1]


def test_redaction_keeps_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, "token=abcdefgh123 and more", 5, 6)], "doc_id long, text string, values int, `found.id` int")
    assert [tuple(r) for r in redact_secrets(docs, find_secrets(docs)).collect()] == [(1, "[secret] and more", 5, 6)]
