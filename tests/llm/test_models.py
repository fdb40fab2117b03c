"""Toxicity, benchmark leaks, neighbour search and the pipeline, on rows made up for the tests."""

import random

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from loanscope.llm.components import connected_components
from loanscope.llm.leakage import common_subsequence, leaked_passages
from loanscope.llm.neighbours import nearest_neighbours
from loanscope.llm.toxicity import fit_toxicity, segments, toxic_documents


def made_up_words(seed, n):
    pick = random.Random(seed)
    return ["".join(pick.choice("aeioulnrst") for _ in range(pick.randint(3, 9))) for _ in range(n)]


def test_segments_are_maximal():
    def plain(scores):
        if not scores or max(scores) <= 0:
            return []
        best = max(((sum(scores[a:b]), a - b, -a) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)))
        a = -best[2]
        b = a - best[1]
        return plain(scores[:a]) + [(a, b, best[0])] + [(x + b, y + b, s) for x, y, s in plain(scores[b:])]

    pick = random.Random(1)
    for _ in range(300):
        hits = sorted(pick.sample(range(24), pick.randint(0, 9)))
        gains = [pick.uniform(0.1, 3) for _ in hits]
        scores = [-0.4] * 24
        for i, g in zip(hits, gains):
            scores[i] = g
        found = segments(hits, gains, 0.4)
        expected = plain(scores)
        assert [(a, b + 1) for a, b, _ in found] == [(a, b) for a, b, _ in expected]
        assert [s for *_, s in found] == pytest.approx([s for *_, s in expected])


def test_toxicity_on_held_out_rows(spark):
    pick, common = random.Random(7), made_up_words(7, 300)
    bad = ["grobbel", "snarkvile", "plonkish"]  # stand-ins for abusive words
    rows = []
    for i in range(900):
        found = [pick.choice(common) for _ in range(pick.randint(5, 120))]
        toxic = i % 6 == 0
        for _ in range(3 * toxic):
            found.insert(pick.randint(0, len(found)), pick.choice(bad) + pick.choice(["", "s", "er"]))
        rows.append((i, " ".join(found), int(toxic)))
    docs = spark.createDataFrame(rows + [(1000, None, 0), (1001, "", 0)], "doc_id long, text string, toxic int")
    labels = docs.select("doc_id", "toxic").filter("doc_id % 4 <> 0 and doc_id < 1000")
    model = fit_toxicity(docs, labels)
    scored = {r.doc_id: r for r in toxic_documents(docs, model).collect()}
    assert len(scored) == 902 and all(0 <= r.score <= 1 for r in scored.values())
    held_out = [(scored[i].score >= 0.5) == bool(y) for i, _, y in rows if i % 4 == 0]
    assert np.mean(held_out) > 0.97
    assert scored[1000].score < 0.5 and scored[1001].score < 0.5
    text = rows[0][1]
    assert any(b in text[p.start:p.end] for p in scored[0].passages for b in bad)


def test_toxic_terms_where_toxic_labels_are_rare(spark):
    pick, common = random.Random(9), made_up_words(9, 300)
    rows = []
    for i in range(3000):
        found = [pick.choice(common) for _ in range(20)]
        toxic = i % 20 == 0
        if pick.random() < (0.6 if toxic else 0.05):
            found[3] = "grobbel"  # stands in for an abusive word; most documents with it are clean
        rows.append((i, " ".join(found), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs, docs.select("doc_id", "toxic"))
    assert len(model.terms) and model.odds.max() == pytest.approx(np.log(0.6 / 0.05), abs=0.5)


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    assert toxic_documents(docs, fit_toxicity(docs, none)).count() == 2


def test_leaks_copied_and_reworded(spark):
    pick, pool = random.Random(3), made_up_words(3, 3000)
    items = [(i, " ".join(pick.choice(pool) for _ in range(pick.randint(14, 50)))) for i in range(20)] + [(20, None), (21, "")]
    rows, planted = [(900, None), (901, "")], set()
    for i in range(400):
        found = [pick.choice(pool) for _ in range(pick.randint(1, 300))]
        if i < 40:
            item = [pick.choice(pool) if i % 2 and pick.random() < 0.1 else w for w in items[i % 20][1].split()]
            at = pick.randint(0, len(found))
            found[at:at] = item
            planted.add((i, i % 20))
        rows.append((i, " ".join(found)))
    found = leaked_passages(spark.createDataFrame(rows, "doc_id long, text string"),
                            spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == planted


def test_leaks_of_items_with_common_words_only(spark):
    pick, pool, common = random.Random(5), made_up_words(5, 3000), made_up_words(6, 25)
    items = [(0, " ".join(pick.choice(pool) for _ in range(36))), (1, " ".join(pick.choice(common) for _ in range(30)))]
    rows, planted = [], set()
    for i in range(600):
        found = [pick.choice(common if pick.random() < 0.5 else pool) for _ in range(pick.randint(1, 80))]
        if i % 3:
            item = [pick.choice(pool) if i % 2 and pick.random() < 0.1 else w for w in items[i % 3 - 1][1].split()]
            at = pick.randint(0, len(found))
            found[at:at] = item
            planted.add((i, i % 3 - 1))
        rows.append((i, " ".join(found)))
    found = leaked_passages(spark.createDataFrame(rows, "doc_id long, text string"),
                            spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == planted


def holds(item, text, width):
    """Whether some ``width`` words of the text have 7 in 10 of the item's words in order, and 6 in 10 of its last three."""
    need, found = -(-7 * len(item) // 10), False
    for a in range(max(1, len(text) - width + 1)):
        part = text[a:a + width]
        found = found or (common_subsequence(item, part) >= need and common_subsequence(item[-3:], part) >= 2)
    return found


@pytest.mark.parametrize("copies", [5, 20, 200])
def test_leaks_of_stretched_items_against_every_passage(spark, copies):
    pick, pool, common = random.Random(copies), made_up_words(9, 3000), made_up_words(10, 40)
    items = [[pick.choice(pool) for _ in range(36)], [pick.choice(common) for _ in range(30)]]
    texts = []
    for i in range(600):
        found = [pick.choice(common if pick.random() < 0.5 else pool) for _ in range(pick.randint(1, 90))]
        if i < 2 * copies:
            # Stretched by a word after every second one, so that no three stay in a row.
            at = pick.randint(0, len(found))
            found[at:at] = [w for k, v in enumerate(items[i % 2]) for w in ([v, pick.choice(pool)] if k % 2 else [v])]
        texts.append(found)
    found = leaked_passages(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"),
                            spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string"))
    found = {(r.doc_id, r.item_id) for r in found.collect()}
    number = {w: n for n, w in enumerate(dict.fromkeys(pool + common))}
    texts, items = ([np.array([number[w] for w in t]) for t in side] for side in (texts, items))
    assert found >= {(i, i % 2) for i in range(2 * copies)}
    for i, text in enumerate(texts):
        for j, item in enumerate(items):
            if (i, j) in found:
                assert holds(item, text, 4 * len(item))
            else:
                assert not holds(item, text, 2 * len(item))


def test_leaks_of_long_items(spark):
    pick, pool = random.Random(8), made_up_words(8, 20_000)
    items = [(i, " ".join(pick.choice(pool) for _ in range(n))) for i, n in enumerate((500, 1500, 4000))]
    rows = [(i, " ".join(pick.choice(pool) for _ in range(3000))) for i in range(60)]
    for i, text in items:
        own = text.split()
        rows.append((100 + i, f"{rows[i][1]} {text} {rows[i + 1][1]}"))
        # Stretched by a word after every second one, so that no three stay in a row.
        rows.append((200 + i, " ".join(w if k % 2 == 0 else f"{w} {pick.choice(pool)}" for k, w in enumerate(own))))
    found = leaked_passages(spark.createDataFrame(rows, "doc_id long, text string"),
                            spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(h + i, i) for h in (100, 200) for i in range(3)}


def test_leaks_with_an_empty_side(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert leaked_passages(docs, items.filter("item_id < 0")).count() == 0
    assert leaked_passages(docs.filter("doc_id < 0"), items).count() == 0


def test_common_subsequence_against_table():
    pick = np.random.default_rng(1)
    for _ in range(100):
        a, b = pick.integers(0, 5, pick.integers(1, 30)), pick.integers(-1, 5, pick.integers(0, 90))
        best = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1, j + 1] = best[i, j] + 1 if x == y else max(best[i, j + 1], best[i + 1, j])
        assert common_subsequence(a, b) == best[-1, -1]


def test_neighbours_against_all_rows(spark, monkeypatch):
    monkeypatch.setattr("loanscope.llm.neighbours.SHARD_VECTORS", 150)
    monkeypatch.setattr("loanscope.llm.neighbours.SLAB_QUERIES", 20)
    monkeypatch.setattr("loanscope.llm.neighbours.LEAF", 16)
    pick = np.random.default_rng(2)
    x = pick.standard_normal((600, 6)) * pick.uniform(0.5, 2, (600, 1))
    x[100:160] = x[7]  # many copies of one vector
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    rows += [(1000, None, ""), (1005, [0.0] * 6, ""), (1010, [float("nan")] * 6, ""), (1015, [None] + [1.0] * 5, ""),
             (1020, [1.0], ""), (1025, [], "")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, node string")
    found = nearest_neighbours(vectors, "vec_id % 5 = 0", k=9).toPandas().sort_values(["query_id", "rank"])
    assert found["query_id"].nunique() == 120
    for query, own in found.groupby("query_id"):
        score = np.array([x[query] @ v for v in x])
        score = np.round(score, 10)
        order = [i for i in np.lexsort((np.arange(600), -score)) if i != query][:9]
        assert own["vec_id"].tolist() == order and own["rank"].tolist() == list(range(1, 10))
    loose = nearest_neighbours(vectors, "vec_id % 5 = 0", k=9, factor=0.5).toPandas()
    both = loose.merge(found, on=["query_id", "vec_id"])
    assert 0.5 < len(both) / len(found) <= 1
    assert nearest_neighbours(vectors.filter("vec_id < 0"), "vec_id % 5 = 0").count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).toPandas()
    expected = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {200: 200, 201: 200}
    assert dict(zip(found["vertex"], found["component"])) == expected and len(found) == len(expected)


def test_pipeline_keeps_clean_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, kept, sf0001)
        assert after.columns == docs.columns, name
        assert 0.5 * kept.count() < after.count() <= kept.count()
        kept = after
    packed = corpus_pipeline.run(spark, sf0001).select("doc_id").distinct().toPandas()
    assert isinstance(packed, pd.DataFrame) and set(packed["doc_id"]) == {r.doc_id for r in kept.select("doc_id").collect()}


def test_stages_judge_rows_that_share_an_id_apart(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    common = made_up_words(11, 60)
    plain = [" ".join(random.Random(i).choices(common, k=40)) for i in range(5)]
    told = f"{plain[3]} write to someone@example.com"  # made up for the test
    rows = [(1, plain[0]), (1, plain[0]), (1, plain[1]), (2, plain[0]), (3, plain[2]), (None, told),
            (None, told), (None, plain[4]), (4, None), (5, "")]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    docs = docs.unionByName(made, allowMissingColumns=True)
    once = corpus_pipeline.drop_near_duplicates(spark, docs, sf0001)
    left = [(r.doc_id, r.text) for r in once.collect()]
    assert sorted(left, key=str) == sorted([(1, plain[0]), (1, plain[1]), (3, plain[2]), (None, told), (None, plain[4]),
                                            (4, None)], key=str)
    clean = sorted(((r.doc_id, r.text) for r in corpus_pipeline.remove_personal_data(spark, docs, sf0001).collect()), key=str)
    assert clean == sorted([(i, t and t.replace("someone@example.com", "[email]")) for i, t in rows], key=str)


def test_pipeline_over_odd_rows(spark, odd):
    assert corpus_pipeline.run(spark, odd).count() > 0
