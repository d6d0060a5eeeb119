"""Links between vectors and documents, and vector search, against brute force."""

import itertools
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelwise.llm import embedding_dedup, minhash_dedup, passages, vector_search
from panelwise.llm.components import connected_components
from panelwise.llm.windows import compare_groups

VECTORS = "vec_id long, embedding array<float>, label int, keys string"


def components(ids, links):
    lowest = {i: i for i in ids}
    while True:
        before = dict(lowest)
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
        if lowest == before:
            return lowest


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    base = rng.standard_normal((40, 16))
    rows = [(i, (base[i % 40] + 0.11 * rng.standard_normal(16) * (i % 3)).tolist(), i % 2) for i in range(400)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, [1.0, 2.0], [2.0, 4.0]]
    return [*((i, v, label, "x") for i, v, label in rows), *((1000 + i, v, 1, "x") for i, v in enumerate(odd)),
            (2000, rows[0][1], None, "x"), (2001, rows[0][1], 0, "x")]


@pytest.mark.parametrize("block", [2048, 7])
def test_vector_links(spark, vectors, block):
    found = embedding_dedup.link_vectors(spark.createDataFrame(vectors, VECTORS), window=32, block=block).toPandas().set_index("vec_id")
    usable = [(i, np.float32(v).astype("f8"), lab) for i, v, lab, _ in vectors
              if lab is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    links = [(a, b) for a, u, x in usable for b, v, y in usable if a != b and x == y and len(u) == len(v)
             and u @ v / np.linalg.norm(u) / np.linalg.norm(v) >= 0.98]
    lowest = components([r[0] for r in vectors], links)
    assert found["component_id"].to_dict() == lowest
    counts = {i: 0 for i in lowest}
    for a, _ in links:
        counts[a] += 1
    assert found["n_links"].to_dict() == counts
    assert (found["kept"] == (found.index == found["component_id"])).all()


def test_repeated_vectors_count_once(spark):
    rows = [(1, [1.0, 0.0], 0, "x"), (2, [1.0, 0.01], 0, "x"), (3, [0.0, 1.0], 0, "x")]
    once, twice = (embedding_dedup.link_vectors(spark.createDataFrame(r, VECTORS)) for r in (rows, [*rows, rows[0], rows[2], (2, None, 0, "x")]))
    assert sorted(once.collect()) == sorted(twice.collect()) == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]


def test_nearest_vectors(spark, vectors):
    rows = spark.createDataFrame(vectors, VECTORS)
    found = vector_search.nearest(rows, rows["vec_id"] % 10 == 0, k=5, shard_rows=50, query_rows=9, leaf=8).toPandas()
    whole = {i: np.floor(np.float32(v).astype("f8") * 1024) for i, v, _, _ in vectors if v and None not in v and np.isfinite(v).all()}
    for query in (i for i in whole if i % 10 == 0):
        best = sorted((-int(v @ whole[query]), i) for i, v in whole.items() if i != query and len(v) == len(whole[query]))[:5]
        own = found[found["query_id"] == query].sort_values("rank")
        assert [(-s, i) for s, i in zip(own["score"], own["vec_id"], strict=True)] == best
        assert own["rank"].tolist() == list(range(1, len(best) + 1))


def test_a_search_skips_shards_of_other_clusters(spark):
    rng = np.random.default_rng(11)
    centres = 4 * rng.standard_normal((8, 12))
    rows = [(i, (centres[i % 8] + 0.1 * rng.standard_normal(12)).tolist(), 0, "x") for i in range(1600)]
    table = spark.createDataFrame(rows, VECTORS)
    index = vector_search.index_vectors(table, table["vec_id"] % 40 == 0, shard_rows=100)
    whole = np.floor(np.float32([r[1] for r in rows]).astype("f8") * 1024)
    fifth = {i: float(np.sort(np.delete(whole @ whole[i], i))[-5]) for i in range(0, 1600, 40)}
    queries = spark.createDataFrame([(i, rows[i][1], f) for i, f in fifth.items()], "vec_id long, embedding array<float>, floor double")
    shards = index.rows.select(*vector_search.SHARD).distinct().count()
    assert shards >= 16
    assert index.visits(queries).count() < len(fifth) * shards / 3
    found = vector_search.nearest(table, table["vec_id"] % 40 == 0, k=5, shard_rows=100, query_rows=7, leaf=16).toPandas()
    assert found[found["rank"] == 5].set_index("query_id")["score"].to_dict() == fifth


def test_repeated_rows_and_rows_without_id_in_a_search(spark):
    rows = [(1, [1.0, 0.0], 0, "x"), (2, [1.0, 0.5], 0, "x"), (3, [0.5, 1.0], 0, "x")]
    odd = [*rows, rows[0], rows[1], (None, [9.0, 9.0], 0, "x"), (3, None, 0, "x")]
    once, twice = (vector_search.nearest(t, t["vec_id"] == 1) for t in (spark.createDataFrame(r, VECTORS) for r in (rows, odd)))
    expected = [(1, 1, 2, 1024 * 1024), (1, 2, 3, 512 * 1024)]
    assert sorted(once.collect()) == sorted(twice.collect()) == expected
    assert vector_search.nearest(once.select("vec_id", F.array(F.lit(1.0)).alias("embedding")).where("false"), F.lit(True)).count() == 0


def test_components_of_chains_and_hubs(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1000, 1000 + i) for i in range(1, 200)] + [(5, 5), (2000, 1999)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long").repartition(8)).toPandas()
    lowest = components({x for e in edges for x in e}, edges)
    assert found.set_index("id")["component"].to_dict() == lowest


def shingles(text, width):
    words = (text or "").lower().split()
    return {tuple(words)} - {()} if len(words) < width else {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


@pytest.mark.parametrize("block", [1000, 5])
def test_document_links(spark, block):
    rng = np.random.default_rng(5)
    texts = [None, "", " \n", "one", "One", "one two", "one two", "a b c"]
    for _ in range(12):
        base = [f"w{k}" for k in rng.integers(0, 500, 120)]
        for edits in (0, 0, 1, 2, 4, 9):
            words = list(base)
            for at in rng.integers(0, 120, edits):
                words[at] = "new"
            texts.append(" ".join(words))
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, region string")
    found = minhash_dedup.link_documents(rows, width=3, percent=85, block=block, usual_bytes=20 * block, crowd=4).toPandas().set_index("doc_id")
    sets = [shingles(t, 3) for t in texts]
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets) if i < j and a and 100 * len(a & b) >= 85 * len(a | b)]
    assert found["component_id"].to_dict() == components(range(len(texts)), links)
    assert found["n_shingles"].sort_index().tolist() == [len(s) for s in sets]


def test_repeated_passages_resist_shifts(spark):
    rng = np.random.default_rng(8)
    words = lambda n: " ".join("".join(chr(97 + c) for c in rng.integers(0, 26, 6)) for _ in range(n))
    shared = words(80)
    texts = [words(50) + " " + shared, "é " + words(7) + " " + shared + " " + words(20), words(150), None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = passages.repeated_passages(rows).toPandas()
    assert sorted(set(found["doc_id"])) == [0, 1]
    for row in found.itertuples():
        assert texts[row.doc_id][row.start:row.end].strip() in shared
        assert row.is_first == (row.doc_id == 0)
    assert found.groupby("doc_id")["n_words"].sum().min() >= 50


def some_words(rng, n):
    return ["".join(chr(97 + c) for c in rng.integers(0, 26, rng.integers(1, 9))) for _ in range(n)]


def test_first_copy_of_a_passage_is_one_that_holds_it(spark):
    # Documents 0 to 39 have five neighbouring words each of the passage that documents 50 and 51 share.
    rng = np.random.default_rng(3)
    shared = some_words(rng, 44)
    pieces = [some_words(rng, 20) + shared[i:i + 5] + some_words(rng, 20) for i in range(40)]
    copies = [some_words(rng, 9) + shared + some_words(rng, 9) for _ in range(2)]
    texts = {**dict(enumerate(map(" ".join, pieces))), 50: " ".join(copies[0]), 51: " ".join(copies[1])}
    found = passages.repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).toPandas()
    assert {(r.doc_id, texts[r.doc_id][r.start:r.end], r.n_words, r.first_doc_id, r.is_first) for r in found.itertuples()} == {
        (50, " ".join(shared), 44, 50, True), (51, " ".join(shared), 44, 50, False)}


def test_pieces_shared_with_different_documents_are_no_passage(spark):
    rng = np.random.default_rng(4)
    whole = some_words(rng, 200)
    texts = [" ".join(some_words(rng, 5) + whole[i:i + 11] + some_words(rng, 5)) for i in range(190)]
    rows = spark.createDataFrame(list(enumerate([*texts, " ".join(whole)])), "doc_id long, text string")
    assert passages.repeated_passages(rows).count() == 0


def test_short_and_periodic_passages_are_found_whole(spark):
    rng = np.random.default_rng(5)
    shared = [some_words(rng, 12) for _ in range(60)] + [["again", "and", f"again{i}"] * 8 for i in range(20)]
    texts = [" ".join(some_words(rng, 6) + words + some_words(rng, 6)) for words in shared for _ in range(2)]
    found = passages.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).toPandas()
    assert {(r.doc_id, texts[r.doc_id][r.start:r.end], r.first_doc_id) for r in found.itertuples()} == {
        (i, " ".join(shared[i // 2]), i // 2 * 2) for i in range(len(texts))}


def passages_by_comparison(texts, n):
    """Runs of n-word stretches that another text has, with the smallest id that has them."""
    spans = {i: [m.span() for m in re.finditer("[^ \\t-\\r]+", t or "")] for i, t in texts.items()}
    stretches = {i: [tuple(texts[i][a:b] for a, b in s[k:k + n]) for k in range(len(s) - n + 1)] for i, s in spans.items()}
    holders = {}
    for i, own in stretches.items():
        for stretch in own:
            holders.setdefault(stretch, set()).add(i)
    found = set()
    for i, own in stretches.items():
        first = [min(holders[s]) if len(holders[s]) > 1 else None for s in own]
        for f, run in itertools.groupby(range(len(own)), key=first.__getitem__):
            run = list(run)
            if f is not None:
                found.add((i, spans[i][run[0]][0], spans[i][run[-1] + n - 1][1], len(run) + n - 1, f, i == f))
    return found


def test_passages_equal_those_found_by_comparison(spark):
    rng = np.random.default_rng(12)
    pool = [some_words(rng, 400) for _ in range(4)]
    texts = {0: None, 1: "", 2: " ".join(["same"] * 3000)}
    for i in range(3, 60):
        words = []
        for _ in range(rng.integers(1, 6)):
            source, at = pool[rng.integers(0, 4)], rng.integers(0, 380)
            words += some_words(rng, rng.integers(0, 9)) + source[at:at + rng.integers(5, 150)]
        texts[i] = "".join(w + ("\n" if rng.random() < 0.02 else " ") for w in words)
    texts[60] = "é " * 5 + " ".join(texts[i] for i in range(3, 60)) + " same" * 2000
    rows = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, chunk string")
    found = passages.repeated_passages(rows, 12).select("doc_id", "start", "end", "n_words", "first_doc_id", "is_first")
    found = [tuple(r) for r in found.collect()]
    assert len(found) == len(set(found))
    assert set(found) == passages_by_comparison(texts, 12)


def test_inserted_text_moves_no_other_cut():
    rng = np.random.default_rng(13)
    words = some_words(rng, 2000)
    before = passages.Stretches(" ".join(words), 12).chunks()[1]
    after = passages.Stretches(" ".join(words[:700] + ["inserted"] + words[700:]), 12).chunks()[1]
    assert 30 < len(before) < 130
    assert len(set(before) - set(after)) <= 4


def test_repeated_rows_have_the_passages_of_one(spark):
    rng = np.random.default_rng(9)
    shared = some_words(rng, 30)
    texts = [" ".join(some_words(rng, 9) + shared + some_words(rng, 9)) for _ in range(3)]
    rows = list(enumerate(texts))
    once, twice = (passages.repeated_passages(spark.createDataFrame(r, "doc_id long, text string")) for r in (rows, [*rows, rows[0], rows[2]]))
    assert sorted(once.collect()) == sorted(twice.collect())
    assert [r["n_words"] for r in once.collect()] == [30] * 3


def test_long_texts_make_smaller_blocks(spark):
    rows = spark.createDataFrame([(i, 0, "x" * 1000) for i in range(60)], "id long, g long, text string")

    def size(group, side):
        return {"a": group["id"][:1], "b": np.array([len(group["id"])])}

    usual, long = (compare_groups(rows, ["g"], "id", 60, size, "a long, b long", load).toPandas()["b"]
                   for load in (None, F.octet_length("text") / 100))
    assert usual.tolist() == [60]
    assert long.max() <= 30 and len(long) > 10


def test_empty_tables(spark):
    assert embedding_dedup.link_vectors(spark.createDataFrame([], VECTORS)).count() == 0
    none = spark.createDataFrame([], "doc_id long, text string")
    assert minhash_dedup.link_documents(none).count() == 0
    assert passages.repeated_passages(none).count() == 0
    rows = spark.createDataFrame([], VECTORS)
    assert vector_search.nearest(rows, rows["vec_id"] >= 0).count() == 0
