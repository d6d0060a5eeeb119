"""Token files, packing and source mixing on small tables with odd rows."""

import os
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelwise.llm import mixing, packing, token_files
from panelwise.llm.encoding import TextEncoder, has_wide_gap

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
TEXTS = [None, "", " ", "a", " a ", "a  b", "a\n b", "a \nb", "a\nb", "\n", "a\n\nb", "it's, ok. 'tis",
         "x<|endoftext|>y", "tab\there  c", "é, ñ. 12,3.", "..,, a.,", "again and again " * 900, "again and again " * 900]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, [None, "a", "b"][i % 3], "extra") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, ids string").repartition(3)


def library_ids(text, end):
    return [*Tokenizer.from_file(FILE).encode(text or "", add_special_tokens=False).ids, end]


def test_encoder_gives_the_library_s_ids():
    with open(FILE, "rb") as source:
        code = TextEncoder(source.read())
    assert [np.frombuffer(b, code.dtype).tolist() for b in code.encode(TEXTS)] == [library_ids(t, 0)[:-1] for t in TEXTS]


def test_wide_gaps():
    rng = np.random.default_rng(0)
    for _ in range(3000):
        text = "".join(rng.choice(list("ab é \n\t\xa0\x1c"), int(rng.integers(0, 7)), p=[.3, .2, .2, .05, .1, .1, .02, .02, .01]))
        assert has_wide_gap(text) == bool(re.search(r"\s\s|[^\S \n]", text))


def test_files_read_back_in_order(spark, docs):
    ordered = docs.repartitionByRange(4, "doc_id").sortWithinPartitions("doc_id")
    rows = token_files.read_token_files(spark, token_files.write_token_files(ordered, FILE, 0)).collect()
    start = 0
    for row, text in zip(sorted(rows, key=lambda r: r["doc_id"]), TEXTS, strict=True):
        ids = library_ids(text, 0)
        assert (row["start"], row["n_tokens"], np.frombuffer(row["ids"], "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_every_token_is_packed_once(docs):
    pieces = packing.pack(docs, FILE, 1, size=64, least=24).toPandas()
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        assert np.concatenate([np.frombuffer(b, "<u4") for b in own["ids"]]).tolist() == library_ids(TEXTS[doc_id // 3], 1)
        assert set(own["doc_tokens"]) == {own["length"].sum()}
    assert len(set(pieces["doc_id"])) == len(TEXTS)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == (own["length"].cumsum() - own["length"]).tolist()
        assert own["length"].sum() in {1, 2, 4, 8, 16, 32, 64}


def test_every_full_window_is_near_the_shares():
    shares = {0: 0.25, 1: 0.45, 2: 0.25, 3: 0.05}
    lengths = {0: [50] * 60, 1: [400] * 13 + [200], 2: [3000], 3: [7] * 85 + [5]}
    taken = np.zeros((30, 4))
    for window, _, source, _, _, n in packing.take_turns(lengths, shares, dict.fromkeys(lengths, 0), 400, 16):
        taken[window, source] += n
    assert np.abs(taken - 400 * np.array(list(shares.values()))).max() <= 32


def test_a_source_ahead_waits_and_one_behind_catches_up():
    lengths = {0: [100] * 50, 1: [100] * 50}
    taken = np.zeros((100, 2))
    for window, _, source, _, _, n in packing.take_turns(lengths, {0: 0.5, 1: 0.5}, {0: 300, 1: -300}, 100, 10):
        taken[window, source] += n
    assert taken[0].tolist() == [0, 100]
    assert (np.abs(taken[10:90] - 50) <= 10).all()


def test_encoder_forgets_only_rare_words(monkeypatch):
    monkeypatch.setattr("panelwise.llm.encoding.REMEMBERED_WORDS", 20)
    with open(FILE, "rb") as source:
        code = TextEncoder(source.read())
    learnt, learn = [], code._learn
    monkeypatch.setattr(code, "_learn", lambda words, *rest: learnt.extend(words) or learn(words, *rest))
    for k in range(30):
        text = "often again " + " ".join(f"rare{k}x{j}" for j in range(9))
        assert np.frombuffer(next(code.encode([text])), code.dtype).tolist() == library_ids(text, 0)[:-1]
    assert learnt.count("often") <= 1 and learnt.count("again") == 1
    assert len(code.words) + len(code.older) < 80


def test_remembered_words_take_little_memory():
    with open(FILE, "rb") as source:
        code = TextEncoder(source.read())
    text = " ".join(np.base_repr(k, 36).lower() for k in range(10**6, 10**6 + 50_000))
    tracemalloc.start()
    before = pa.total_allocated_bytes()
    ids = [np.frombuffer(b, code.dtype).tolist() for b in code.encode([text])]
    assert ids == [library_ids(text, 0)[:-1]]
    del ids
    held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before
    tracemalloc.stop()
    assert held < 80 * 50_000


def test_a_word_is_learnt_once_whatever_mark_follows(monkeypatch):
    with open(FILE, "rb") as source:
        code = TextEncoder(source.read())
    learnt, learn = [], code._learn
    monkeypatch.setattr(code, "_learn", lambda words, *rest: learnt.extend(words) or learn(words, *rest))
    texts = ["the lamp!! a lamp? lamp's lamp; lamp7\nlamp", "lampé lampé. it'll. don't 'sx <lamp>.\nÉté жук, ×a µb 12b3.c\n"]
    assert [np.frombuffer(b, code.dtype).tolist() for b in code.encode(texts)] == [library_ids(t, 0)[:-1] for t in texts]
    assert sum(w.startswith("lamp") and w.isascii() for w in learnt) == 2  # after a space and after a line break


def test_empty_tables(docs):
    none = docs.where("false")
    assert token_files.token_digests(none, FILE).count() == 0
    assert packing.pack(none, FILE, 1).count() == 0
    assert mixing.taken_words(none).count() == 0


def test_mix_meets_the_targets(spark):
    rng = np.random.default_rng(0)
    rows = [(i, " ".join("w" * int(rng.integers(0, 9))), s, "x") for i, s in enumerate(["a"] * 30 + ["b"] * 900 + [None] * 300)]
    rows += [(5000, None, "b", "x"), (5001, "", "only empty", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    options = {"block_words": 200, "shard_blocks": 4}
    found = mixing.taken_words(docs, **options).join(docs.select("doc_id", "source"), "doc_id").toPandas()
    words = {i: len((t or "").split()) for i, t, _, _ in rows}
    assert {r.doc_id: r.size for r in found[["doc_id", "size"]].rename(columns={"size": "n"}).assign(size=found["size"]).itertuples()} == words
    sizes, total = found.groupby("source", dropna=False)["size"].sum(), found["size"].sum()
    weights, targets = {"a": 1, "b": 2, "only empty": 3, None: 1}, {}
    free, left = dict(weights), total
    while True:  # share what is left by weight until no source is above its limit
        share = {s: left * w / sum(free.values()) for s, w in free.items()}
        size = {s: sizes[sizes.index.isna()].iloc[0] if s is None else sizes[s] for s in weights}
        over = [s for s in free if share[s] > 3 * size[s]]
        targets.update(share)
        if not over:
            break
        for s in over:
            targets[s] = 3 * size[s]
            left -= targets[s]
            del free[s]
    for source, own in found.groupby("source", dropna=False):
        key = source if isinstance(source, str) else None
        assert own["target"].iloc[0] == pytest.approx(targets[key])
        assert abs(own["taken"].sum() - targets[key]) <= 9
    assert (found["taken"] <= 3 * found["size"]).all()
    again = mixing.taken_words(docs.repartition(5), **options).toPandas().set_index("doc_id")["taken"]
    assert again.sort_index().tolist() == found.set_index("doc_id")["taken"].sort_index().tolist()


def test_repeated_rows_are_mixed_once_each(spark):
    rows = [(i // 2, "one two three" if i // 2 % 3 else None, "ab"[i // 2 % 2], "x") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, row string")
    found = mixing.taken_words(docs, weights=(1,), block_words=10)
    assert found.count() == 60
    drawn = mixing.mixed_documents(docs, weights=(1,), block_words=10)
    assert drawn.columns == docs.columns
    assert drawn.agg(F.sum(mixing.n_words("text"))).first() == found.agg(F.sum("taken")).first()
    assert found.where("taken > 3 * size").isEmpty()


def test_blocks_are_dealt_in_halves(spark):
    blocks = spark.range(1000).selectExpr("cast(id % 7 as int) source_no", "id block", "0 pass", "0L upto")
    dealt = mixing.deal_to_shards(blocks, 16, 0)
    shards = [r["count"] for r in dealt.groupBy("shard").count().collect()]
    assert len(shards) == 32 and set(shards) <= {31, 32}
    assert dealt.select("block").distinct().count() == dealt.count() == 1000
