"""Learned language, quality and mixing on rows made for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from monthwise.llm import language, mixing, quality
from monthwise.llm.text import even_sample, hash_bound

WORDS = {"en": "the house and water with light under stone over green river that which when".split(),
         "de": "das haus und wasser mit licht unter stein der fluss welcher nicht auch schon".split(),
         "fr": "la maison et eau avec lumière sous pierre le fleuve vert que quand être".split()}


def invented(draw, lang, words):
    return " ".join(draw.choices(WORDS[lang], k=words))


@pytest.fixture(scope="module")
def texts(spark):
    draw = random.Random(1)
    rows = [(k, invented(draw, lang, draw.randrange(15, 60)), lang)
            for k, lang in enumerate(draw.choices(["en", "de", "fr"], [8, 3, 1], k=400))]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").cache()


def test_held_out_languages_are_recognised(texts):
    found = language.identify(texts.where("doc_id >= 200"), language.learn_profiles(texts.where("doc_id < 200")))
    right = found.join(texts, "doc_id").where("language = lang").count()
    assert right == 200


def test_odd_texts_have_no_language(spark, texts):
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 34 !?"), (4, "das haus " * 50_000)], "doc_id long, text string")
    odd = odd.withColumn("key", F.lit("clash")).withColumn("language", F.lit("clash"))
    found = {r["doc_id"]: r["language"] for r in language.identify(odd, language.learn_profiles(texts)).collect()}
    assert found == {1: "und", 2: "und", 3: "und", 4: "de"}
    assert language.learn_profiles(texts.limit(0)) == {}
    assert {r["language"] for r in language.identify(odd, {}).collect()} == {"und"}


def test_held_out_quality_is_ranked(spark):
    draw = random.Random(2)
    rows = []
    for k in range(600):
        good = k % 3 > 0
        text = invented(draw, "en", 40)
        rows.append((k, text if good else "".join(draw.choice([c, c.upper(), "#", "$$"]) for c in text), int(good)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    ranking = quality.learn_ranking(docs.where("doc_id < 300"))
    found = quality.score(docs.where("doc_id >= 300"), ranking)
    right = found.where((F.col("quality_score") >= quality.ACCEPTED_SCORE) == (F.col("quality") == 1)).count()
    assert right >= 295


def test_ranking_is_learned_from_all_pairs(spark):
    draw = random.Random(4)
    rows = []
    for k in range(300):
        noise = 0.1 if k % 3 else 0.2
        text = "".join(draw.choice("#$X7") if draw.random() < noise * draw.random() else c for c in invented(draw, "en", draw.randrange(5, 50)))
        rows.append((text, int(k % 3 > 0)))
    ranking = quality.learn_ranking(spark.createDataFrame(rows, "text string, quality int").repartition(3))
    features, good = np.array([quality.shape(text) for text, _ in rows]), np.array([mark == 1 for _, mark in rows])
    assert ranking.centre == pytest.approx(features.mean(axis=0)) and ranking.spread == pytest.approx(features.std(axis=0), abs=1e-8)
    standard = np.clip((features - ranking.centre) / ranking.spread, -8, 8)
    apart = (standard[good][:, None] - standard[~good]).reshape(-1, standard.shape[1])
    slope = apart.T @ (1 / (1 + np.exp(apart @ ranking.weights))) / len(apart) - 1e-3 * ranking.weights
    assert np.abs(slope).max() < 1e-4
    assert ranking.cut == pytest.approx(np.quantile(standard @ ranking.weights, 1 - good.mean()))


def test_quality_without_labels_keeps_everything(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", None), (3, "some words", None)], "doc_id long, text string, quality int")
    ranking = quality.learn_ranking(docs)
    scores = [r["quality_score"] for r in quality.score(docs, ranking).collect()]
    assert len(scores) == 3 and all(quality.ACCEPTED_SCORE <= s <= 1 for s in scores)
    assert quality.score(docs.limit(0), ranking).count() == 0


def test_rates_reach_the_targets(spark, texts):
    weights = {"en": 0.4, "de": 0.35, "fr": 0.25}
    rated = mixing.mixing_rates(texts, texts, weights)
    tokens = {name: rated.agg(F.sum(F.col("tokens") * F.col("rate") * F.col("domains")[name])).first()[0] for name in weights}
    total = sum(tokens.values())
    assert {name: n / total for name, n in tokens.items()} == pytest.approx(weights, abs=0.02)
    assert rated.count() == 400 and rated.where("copies < 1 or rate < 1").count() == 0


def test_rates_tell_how_far_targets_are_missed(spark, texts):
    reached = mixing.mixing_rates(texts, texts, {"en": 0.4, "de": 0.35, "fr": 0.25}).select("off_target").distinct().collect()
    assert len(reached) == 1 and reached[0][0] < 0.02
    shares = spark.createDataFrame([(1, 10, [0.5, 0.5]), (2, 30, [0.5, 0.5])], "doc_id long, tokens long, shares array<double>")
    missed = mixing.fit_rates(shares, ["a", "b"], {"a": 0.9, "b": 0.1}).first()["off_target"]
    assert missed == pytest.approx(0.4, abs=0.05)


def test_small_domains_have_words_of_their_own(spark):
    rows = [(f"big{k % 40} big{k % 7}", "large") for k in range(400)] + [("tiny small", "little"), ("小さい", "japanese")]
    counted = spark.createDataFrame(rows, "text string, lang string")
    names, words = mixing.learn_words(counted, vocabulary=5, domain_vocabulary=2)
    found = {r["word"] for r in words.collect()}
    assert names == ["japanese", "large", "little"] and {"tiny", "small"} <= found and len(found & {f"big{k}" for k in range(40)}) == 5
    shares = {r["doc_id"]: r["shares"] for r in mixing.domain_shares(
        spark.createDataFrame([(1, "さい"), (2, "tiny")], "doc_id long, text string"), names, words).collect()}
    assert shares[1][0] > 0.5 and shares[2][2] > 0.5


def test_most_frequent_words_equal_a_full_sort(spark):
    draw = random.Random(4)
    rows = [(f"w{k}", draw.choice("ab"), int(2 ** draw.uniform(0, 12))) for k in range(900)]
    found = mixing.most_frequent(spark.createDataFrame(rows, "word string, domain string, n long"), 50, "domain")
    expected = {w for d in "ab" for _, w in sorted((-n, w) for w, own, n in rows if own == d)[:50]}
    assert {r["word"] for r in found.collect()} == expected


def test_rates_of_odd_texts(spark, texts):
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "zzz"), (4, "the house")], "doc_id long, text string").withColumn("word", F.lit("clash"))
    rated = {r["doc_id"]: r["tokens"] for r in mixing.mixing_rates(odd, texts).collect()}
    assert rated == {1: 0, 2: 0, 3: 1, 4: 2}
    assert mixing.mixing_rates(odd.limit(0), texts).count() == 0
    assert mixing.mixing_rates(odd, texts.limit(0)).count() == 4


def test_samples_of_any_size(spark):
    for total in (20_001, 10 ** 9, 50 * 10 ** 9, 10 ** 15):
        share = (hash_bound(20_000, total) + (1 << 63)) / (1 << 64)
        assert share * total == pytest.approx(20_000, rel=1e-3)
    rows = spark.range(30_000).select(F.col("id").cast("string").alias("text"))
    assert 800 < even_sample(rows, 1000).count() < 1200 and even_sample(rows, 30_000).count() == 30_000
    with pytest.raises(ValueError):
        even_sample(spark.range(5000).select(F.lit("one text").alias("text")), 1)
