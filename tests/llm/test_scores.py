"""Language, quality, fingerprints and source mixes on small invented corpora."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shelfspark.llm import fingerprints, mixing
from shelfspark.llm.language import Network, identify_language
from shelfspark.llm.quality import score_quality


def invented_text(draw, syllables, words=40):
    return " ".join("".join(draw.choices(syllables, k=draw.randrange(1, 4))) for _ in range(words))


def test_gradients_match_finite_differences():
    draw = np.random.default_rng(1)
    network = Network.new(3)
    for name in ("inputs", "states", "outputs", "bias"):
        setattr(network, name, getattr(network, name).astype(np.float64))
    chunks, filled = draw.integers(97, 105, (4, 9)).astype(np.uint8), np.ones((4, 9))
    language = np.array([0, 1, 2, 1])

    def loss():
        scores = network.scores(chunks).astype(np.float64)
        return -np.log(scores[np.arange(4), :, language]).mean()

    for weights, slope in zip(network.weights(), network.gradients(chunks, filled, language), strict=True):
        place = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        weights[place] += 0.01
        high = loss()
        weights[place] -= 0.02
        low = loss()
        weights[place] += 0.01
        assert abs((high - low) / 0.02 - slope[place]) < 0.02 * abs(slope[place]) + 1e-4


def test_held_out_texts_get_their_language(spark):
    draw = random.Random(2)
    kinds = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ver"]}
    rows = [(i, invented_text(draw, kinds[lang]), lang, 0.5) for i in range(80) for lang in kinds]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    tests = frame.where("doc_id >= 40").unionByName(
        spark.createDataFrame([(900, None, "und", 0.0), (901, "", "und", 0.0), (902, "12 %% 3", "und", 0.0)], frame.schema)
    )
    found = identify_language(tests, frame.where("doc_id < 40"))
    assert found.columns == ["doc_id", "text", "lang", "lang_pred", "score"]
    assert all(row["lang_pred"] == row["lang"] and 0 <= row["score"] <= 1 for row in found.collect())
    assert {r["lang_pred"] for r in identify_language(tests, frame.limit(0)).collect()} == {"und"}


def test_quality_learns_marks_and_shrinks_small_sites(spark):
    draw = random.Random(3)
    rows = []
    for i in range(400):
        good = i % 4 > 0
        text = invented_text(draw, ["ka", "lo", "mi", "re"])
        rows.append((i, text if good else text.replace(" ", "%%% "), "big" if i < 390 else None, str(i % 2), int(good)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, host string, path string, good int")
    found = score_quality(frame.drop("good"), frame.select("doc_id", "good").where("doc_id < 200")).collect()
    assert len(found) == 400 and all(row["kept"] == (row["doc_id"] % 4 > 0) for row in found)
    empty = spark.createDataFrame([(1, None, None, None), (2, "", "h", "p")], "doc_id long, text string, host string, path string")
    assert [r["score"] for r in score_quality(empty, frame.select("doc_id", "good").limit(0)).collect()] == [0.0, 0.0]


def test_fingerprints_add_up_and_measure_shared_text(spark):
    one, two, both, swapped, none, null = fingerprints.fingerprints(
        pa.array(["x y z", "foo bar", "x y z\nfoo bar", "foo bar\nx y z", "", None])
    )
    assert (both == one + two).all() and (both == swapped).all() and (both - two == one).all()
    assert not none.any() and not null.any()
    draw = random.Random(4)
    docs = [(i, invented_text(draw, [f"s{i % 97}", "é", "t"], 300)) for i in range(40)] + [(50, None), (None, "ab")]
    found = fingerprints.compare_with_edits(spark.createDataFrame(docs, "doc_id long, text string").repartition(4)).collect()
    order = sorted(docs, key=lambda row: -1 if row[0] is None else row[0], reverse=True)
    after = {doc: order[(k + 1) % len(order)][1] or "" for k, (doc, _) in enumerate(order)}
    texts = dict(docs)
    assert len(found) == len(docs)
    for row in found:
        text = texts[row["doc_id"]] or ""
        half = len(text) // 2
        assert row["edited"] == text[: len(text) - half] + after[row["doc_id"]][:half]
    assert np.mean([row["near_edited"] for row in found]) > 0.35 > np.mean([row["near_next"] for row in found])


def test_fingerprints_of_strings_on_which_polynomial_hashes_agree():
    for size in (1024, 2048, 4096):
        signs = ["ab"[k.bit_count() % 2] for k in range(size)]
        one, two = "".join(signs), "".join("b" if sign == "a" else "a" for sign in signs)
        found = fingerprints.fingerprints(pa.array([one, two, f"{one}\nx", f"{two}\nx"]))
        assert len({row[: fingerprints.EXACT_LANES].tobytes() for row in found}) == 4
        assert (found[2] - found[0] == found[3] - found[1]).all()


def test_likeness_of_very_repetitive_texts():
    text = "same " * 40_000
    one, two = fingerprints.fingerprints(pa.array([text, text[: len(text) // 2] + " ".join(map(str, range(20_000)))]))
    assert fingerprints.likeness(one[None], two[None])[0] > 0.7


def test_apportionment_gives_seats_to_the_highest_quotients():
    draw = np.random.default_rng(5)
    for _ in range(50):
        votes, seats = draw.integers(0, 500, draw.integers(1, 9)), int(draw.integers(0, 60))
        want = np.zeros(len(votes), int)
        for _ in range(seats if votes.sum() else 0):
            want[np.argmax(votes / (2 * want + 1))] += 1
        assert mixing.apportion(votes, seats).tolist() == want.tolist()


def test_mix_comes_near_its_targets(spark):
    draw = random.Random(6)
    rows = [(i, draw.choice("abc"), "w " * draw.randrange(0, 400)) for i in range(500)] + [(900, None, "w " * 50), (901, "a", None)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = mixing.mix_sources(frame).toPandas()
    assert len(found) == len(rows) and (found["taken"] <= 3 * found["size"]).all()
    sums = found.fillna({"source": "null"}).groupby("source").agg({"size": "sum", "source_size": "first", "target": "first", "taken": "sum"})
    assert (sums["size"] == sums["source_size"]).all() and abs(sums["target"].sum() - found["size"].sum()) < 1e-6
    assert ((sums["taken"] - sums["target"]).abs() <= mixing.BLOCK_WORDS).all() and sums.loc["null", "target"] == 150
    mixed = mixing.mixed_documents(frame).agg(F.sum(F.regexp_count("text", F.lit(mixing.WORD)))).first()[0]
    assert mixed == found["taken"].sum()
    assert mixing.mix_sources(frame.limit(0)).count() == 0
