"""Corpus operators against brute force, library results and round trips, on small and odd rows."""

from __future__ import annotations

import itertools
import os
import random
import time
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from velado.llm import benchmark_leaks, byte_bpe, chat, languages, toxicity
from velado.llm.filters import key_filter, may_hold
from velado.llm.near_duplicates import linked_sets, near_duplicates
from velado.llm.repeats import remove_repeats
from velado.llm.shards import pack_shards
from velado.llm.similar_vectors import close_pairs, similar_vectors
from velado.llm.token_counts import token_count
from velado.operators.components import connected_components, local_components

SCHEMA = "doc_id bigint, text string, id string, shard string, grp string"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _texts() -> list[tuple[int | None, str | None]]:
    """Invented words with copies, near copies, shared passages and odd texts."""
    pick = random.Random(7)
    words = ["".join(pick.choices("abcdeé", k=pick.randint(1, 6))) for _ in range(400)]
    texts = [" ".join(pick.choices(words, k=pick.choice([3, 30, 80, 200]))) for _ in range(60)]
    passage = " ".join(pick.choices(words, k=45))
    for n in range(20):
        copy = texts[n].split()
        copy[pick.randrange(len(copy))] = "changed"
        texts += [texts[n], " ".join(copy), f"{texts[n + 20]} {passage} end{n}"]
    texts += ["", None, " \n ", "a", "A", "ha " * 45, "x" * 60_000, " ".join(words * 10)]
    return [*enumerate(texts), (None, texts[0]), (None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", None, "y") for i, t in _texts()], SCHEMA).repartition(3)


def _words(text: str | None) -> list[str]:
    return (text or "").encode().split()


def _roots(ids: list[int], links: list[tuple[int, int]]) -> dict[int, int]:
    root = {i: i for i in ids}
    for _ in ids:
        before = dict(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    return root


def test_near_duplicates_equal_brute_force(docs):
    sets = {}
    for i, text in _texts():
        words = [w.lower() for w in _words(text)]  # bytes.lower changes A to Z only
        sets[i] = {tuple(words[n : n + 4]) for n in range(max(len(words) - 3, 1))} if words else set()
    ids = [i for i in sets if i is not None]
    links = [(a, b) for a, b in itertools.combinations(ids, 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0]
    root = _roots(ids, links)
    rows = near_duplicates(docs, shingle_words=4).collect()
    assert len(rows) == len(_texts())
    assert {r.id: (r.n_shingles, r.component_id, r.kept) for r in rows if r.id is not None} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in ids
    }
    assert all(r.kept and r.component_id is None for r in rows if r.id is None)
    assert near_duplicates(docs.where("false")).collect() == []


def test_links_inside_a_group_connect_what_brute_force_connects():
    pick = np.random.default_rng(2)
    base = np.arange(60, dtype=np.uint64)
    sets = [np.unique(np.concatenate([pick.choice(base, 50, replace=False), pick.integers(100, 140, 4).astype(np.uint64)])) for _ in range(80)]
    pairs = [(i, j) for i, j in itertools.combinations(range(80), 2) if 100 * (n := len(np.intersect1d(sets[i], sets[j]))) >= 80 * (len(sets[i]) + len(sets[j]) - n)]
    found = linked_sets(sets, 80)
    assert set(map(tuple, map(sorted, found))) <= set(pairs)
    assert _roots(list(range(80)), found) == _roots(list(range(80)), pairs)


def test_sets_with_a_common_passage_are_not_compared():
    pick = np.random.default_rng(6)
    passage = pick.integers(0, 2**63, 120).astype(np.uint64)
    sets = [np.unique(np.concatenate([passage, pick.integers(0, 2**63, 100).astype(np.uint64)])) for _ in range(3_000)]
    sets.append(np.unique(np.append(sets[5][:-1], np.uint64(1))))
    begin = time.process_time()
    assert linked_sets(sets, 80) == [(5, 3_000)]
    assert time.process_time() - begin < 10  # comparing all with all takes minutes


@pytest.mark.parametrize("task_links", [0, 1_000_000])
def test_connected_components(spark, task_links):
    pick = random.Random(3)
    links = [(pick.randrange(60), pick.randrange(60)) for _ in range(40)] + [(100, n) for n in range(101, 130)] + [(None, 1)]
    got = connected_components(spark.createDataFrame(links, "a bigint, b bigint"), task_links).collect()
    a, b = np.array(links[:-1]).T
    want = {n: int(low) for n, low in enumerate(local_components(130, a, b)) if low != n}
    assert {r.node: r.component for r in got} == want


def test_repeats_equal_brute_force(docs):
    seen, want = set(), {}
    for i, text in sorted(((i, t) for i, t in _texts() if i is not None), key=lambda x: x[0]):
        words = _words(text)
        gone = [False] * len(words)
        for n in range(len(words) - 19):
            window = tuple(words[n : n + 20])
            if window in seen:
                gone[n : n + 20] = [True] * 20
            seen.add(window)
        want[i] = (len(words), sum(gone), b" ".join(w for w, g in zip(words, gone, strict=True) if not g).decode())
    rows = remove_repeats(docs, window=20).collect()
    assert {r.doc.doc_id: (r.n_words, r.n_removed, r.kept) for r in rows if r.doc.doc_id is not None} == want
    assert all(r.n_removed == 0 for r in rows if r.doc.doc_id is None)
    assert rows[0].doc.asDict().keys() == set(docs.columns)
    assert remove_repeats(docs.where("false")).collect() == []


def test_filter_holds_every_key(spark):
    keys = np.array([0, 1, 7, 8, 32_767, 32_768, 2**27 + 5, -1, -(2**63)], dtype=np.int64)
    bits = key_filter(spark.createDataFrame([(int(k),) for k in keys] + [(None,)], "k bigint"), F.col("k"))
    assert may_hold(bits, keys).all() and not may_hold(bits, np.array([2, 9, 40_000])).any()


def test_benchmark_leaks_equal_brute_force(spark):
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdefg", k=5)) for _ in range(300)]
    items = [(n, " ".join(pick.choices(words, k=k))) for n, k in enumerate([3, 12, 30, 30, 57, 57])] + [(6, ""), (7, None), (None, "a b c")]
    texts = [" ".join(pick.choices(words, k=80)) for _ in range(10)]
    for _, item in items[:6]:
        text = item.split()
        edited = [*text[:-1], "other"]
        texts += [item.upper(), f"{texts[0]} {item} {texts[1]}", f"{texts[2]} {' '.join(edited)} {texts[3]}", " ".join(text[: len(text) // 2])]

    def shingles(text: str | None) -> list[tuple]:
        own = [w.lower() for w in _words(text)]
        return [tuple(own[n : n + 5]) for n in range(max(len(own) - 4, 1))] if own else []

    want = {}
    for i, text in enumerate(texts):
        for n, item in items[:6]:
            a, b = shingles(text), shingles(item)
            for at in range(max(len(a) - len(b), 0) + 1):
                own, other = Counter(a[at : at + len(b)]), Counter(b)
                alike = (own & other).total() / (own | other).total()
                want[i, n] = max(want.get((i, n), 0), alike)
    frame = spark.createDataFrame([*enumerate(texts), (98, None), (99, "")], "doc_id bigint, text string")
    leaks = benchmark_leaks.benchmark_leaks(F.col("text"), spark.createDataFrame(items, "item_id bigint, text string"))
    rows = frame.select("doc_id", F.explode(leaks).alias("x")).select("doc_id", "x.*").collect()
    assert {(r.doc_id, r.item_id): round(r.similarity, 9) for r in rows} == {k: round(v, 9) for k, v in want.items() if v >= 0.8}
    none = benchmark_leaks.benchmark_leaks(F.col("text"), spark.createDataFrame([], "item_id bigint, text string"))
    assert {len(r[0]) for r in frame.select(none).collect()} == {0}


def test_similar_vectors_equal_brute_force(spark):
    pick = np.random.default_rng(4)
    base = pick.normal(size=(12, 20))
    rows = [(n, (base[n % 12] + pick.normal(size=20) * 0.08).tolist(), n % 3) for n in range(150)]
    rows += [(200 + n, [2 * x for x in rows[0][1]] if n else rows[0][1], 0) for n in range(5)]
    odd = [None, [], [0.0] * 20, [None] * 20, [float("nan")] * 20, [float("inf")] * 20, [1.0, 2.0]]
    rows += [(300 + n, v, 0) for n, v in enumerate(odd)] + [(400, rows[0][1], None)]
    units = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if i < 300}
    labels = {i: label for i, _, label in rows}
    links = [(a, b) for a, b in itertools.combinations(units, 2) if labels[a] == labels[b] and units[a] @ units[b] >= 0.93]
    root, degree = _roots([i for i, _, _ in rows], links), Counter(i for pair in links for i in pair)
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    got = {r.id: (r.n_links, r.component_id, r.kept) for r in similar_vectors(frame, 0.93).collect()}
    assert links and got == {i: (degree[i], root[i], root[i] == i) for i, _, _ in rows}
    assert similar_vectors(frame.where("false"), 0.93).collect() == []


def test_pairs_of_nearly_equal_vectors_fit_in_memory():
    rows = np.random.default_rng(1).normal(1, 0.01, (2_048, 64))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    tracemalloc.start()
    i, j = close_pairs(rows, rows, np.linalg.eigh(rows.T @ rows)[1][:, ::-1], 0.9)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(i) == len(j) == 2_048**2 and peak < 500 << 20


def test_shards_are_whole_balanced_and_gapless(docs):
    rows = pack_shards(docs, 4).collect()
    assert Counter(r.id for r in rows) == Counter(i for i, _ in _texts())
    shards = [[r for r in rows if r.shard == n] for n in range(4)]
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in shards)
    sizes = [sum(r.size for r in own) for own in shards]
    assert max(sizes) - min(sizes) <= 60_016  # one text is that long
    assert pack_shards(docs.where("false"), 4).collect() == []


def test_token_counts_equal_the_library(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    # Control strings and unusual white space, made up for the test.
    more = [(900, "a<|endoftext|>b <|startoftext|>"), (901, "x\x1cy　z w İI ΑΣ é ́")]
    frame = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame(more, "doc_id bigint, text string"))
    got = Counter((r.text, r.n) for r in frame.select("text", token_count(frame, path).alias("n")).collect())
    texts = [t for _, t in _texts() + more]
    assert got == Counter((t, len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for t in texts)


def test_byte_bpe_equals_tiktoken_and_decodes(spark):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = byte_bpe.read_ranks(file.read())
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    pick = random.Random(1)
    texts = ["".join(pick.choices("aé ñ'sblrevdtm\n\t!1\x1f\x85中𝒳𐍈 　 ", k=pick.randrange(60))) for _ in range(3_000)]
    texts += [t for _, t in _texts()] + ["a" * 999, "<|endoftext|> it's"]
    shared = byte_bpe.vocabulary(spark, path)
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    for r in frame.select("text", byte_bpe.encode(F.col("text"), shared).alias("ids")).withColumn("back", byte_bpe.decode(F.col("ids"), shared)).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(r.text or "")
        assert r.back == (r.text or "").encode()


def test_languages_are_found_in_held_out_texts(spark):
    # Made up for the test: words of three invented languages.
    pick = random.Random(9)
    sounds = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "er"], "cc": ["eau", "ou", "tre"]}

    def text(lang: str) -> str:
        return " ".join("".join(pick.choices(sounds[lang], k=3)) for _ in range(30))

    train = spark.createDataFrame([(text(x), x) for x in sounds for _ in range(40)] + [(None, "aa"), ("x", None)], "text string, lang string")
    model = languages.train(train)
    test = [(text(x), x) for x in sounds for _ in range(20)] + [("", "und"), (None, "und"), ("12 !", "und"), ("😀 12 🚀🚀", "und")]
    rows = spark.createDataFrame(test, "text string, lang string").select("lang", languages.language_of(F.col("text"), model).alias("p")).collect()
    assert all(r.p.language == r.lang and 0 <= r.p.score <= 1 for r in rows)
    strange = spark.createDataFrame([("ξενη γλωσσα εδω",)], "text string").select(languages.language_of(F.col("text"), model)["accepted"])
    assert strange.first()[0] is False
    assert np.allclose(sum(np.exp(model.value._log_probabilities(np.arange(65_536, dtype=np.uint64)))), 1)
    with pytest.raises(ValueError):
        languages.train(train.where("false"))


@pytest.mark.parametrize("runs", [400_000, 20])
def test_language_models_equal_the_formula_over_all_runs(spark, monkeypatch, runs):
    monkeypatch.setattr(languages, "RUNS_PER_LANGUAGE", runs)
    pick = random.Random(14)
    texts = ["".join(pick.choices("abcd ", [9, 5, 2, 1, 3], k=40)).strip() for _ in range(50)]
    model = languages.train(spark.createDataFrame([(t, "aa") for t in texts], "text string, lang string")).value
    padded = ["\0\0\0" + " ".join(t.split()) for t in texts]
    counts = [Counter(t[i - 3 : i + 1] for t in padded for i in range(3, len(t)))]
    for _ in range(3):
        counts.append(Counter(run[1:] for run in counts[-1]))

    def chance(run: str) -> float:
        if not run:
            return 1 / (1 << 16)
        level = counts[4 - len(run)]
        following = [n for r, n in level.items() if r[:-1] == run[:-1]]
        if not following:
            return chance(run[1:])
        return (max(level[run] - 0.75, 0) + 0.75 * len(following) * chance(run[1:])) / sum(following)

    wanted = ["".join(r) for r in itertools.product("abcdx", repeat=4)]
    codes = np.array([int.from_bytes(r.encode("utf-16-be")) for r in wanted], dtype=np.uint64)
    found = np.exp(model._log_probabilities(codes)[:, 0])
    if runs > 20:
        assert np.allclose(found, [chance(r) for r in wanted])
    # Whatever is sent along, the chances of all characters add up to one.
    for before in ("abc", "dxa", "\0\0\0"):
        start = int.from_bytes(before.encode("utf-16-be")) << 16
        assert np.isclose(np.exp(model._log_probabilities(np.arange(1 << 16, dtype=np.uint64) + np.uint64(start))).sum(), 1)
    assert all(len(level.runs) <= runs for level in model.levels[0])


def test_languages_late_in_a_table_are_calibrated_too(spark):
    # Made up for the test: all texts of one invented language stand before those of another.
    rows = [("kato mika tomi " * 3, "aa")] * 5_000 + [("schung ersch unger " * 3, "bb")] * 50
    model = languages.train(spark.createDataFrame(rows, "text string, lang string").coalesce(1))
    assert np.isfinite(model.value.limits).all()


def test_toxic_words_are_learned_and_the_search_is_exact(spark):
    # Made up for the test: "grumf" and its forms stand for toxic words.
    pick = random.Random(11)
    rows = [(n, " ".join(["".join(pick.choices("abcde", k=4)) for _ in range(30)] + ["grumfo" if n % 2 else "grumfish"] * (n % 5 == 0)), int(n % 5 == 0)) for n in range(600)]
    docs = spark.createDataFrame([*rows, (None, "grumf", 1), (1000, None, 0)], "doc_id bigint, text string, toxic int")
    scorer = toxicity.train(docs, docs.select("doc_id", "toxic").where("doc_id is null or doc_id < 400 or doc_id = 1000"))
    scored = docs.select("doc_id", "toxic", toxicity.toxicity_of(F.col("text"), scorer).alias("p")).collect()
    assert all((r.p.score >= 0.5) == bool(r.toxic) for r in scored)
    index = scorer.value.index
    table = np.zeros((len(index.idf), len(index.ids)))
    for n, (held, weights) in enumerate(index.blocks):
        table[held, n * toxicity.BLOCK : n * toxicity.BLOCK + weights.shape[1]] = weights
    known = len(scorer.value.terms.terms)
    for size in range(1, known):
        terms = np.sort(np.random.default_rng(size).choice(known, size, replace=False))
        cosines = index.weigh(terms, np.ones(size)) @ table[terms]
        best = np.sort(cosines[cosines > 0])[::-1][: toxicity.NEIGHBOURS]
        assert np.allclose(index.nearest(terms, np.ones(size))[1], best)
    empty = toxicity.train(docs.where("false"), docs.select("doc_id", "toxic"))
    assert {r[0] for r in docs.select(toxicity.toxicity_of(F.col("text"), empty)["score"]).collect()} == {0.0}


@pytest.mark.parametrize("share", [10, 50, 80])
def test_toxic_texts_are_found_at_any_share(spark, share):
    # Made up for the test: "grumf" stands for a toxic word; other texts hold "snarb" once where toxic ones repeat it.
    pick = random.Random(share)
    rows = []
    for n in range(1_500):
        toxic = n % 100 < share
        marks = (["grumf"] if n % 3 else ["snarb"] * 6) if toxic else ["snarb"] * (n % 4 == 0)
        rows.append((n, " ".join(["".join(pick.choices("abcde", k=4)) for _ in range(20)] + marks), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    scorer = toxicity.train(docs, docs.select("doc_id", "toxic").where("doc_id < 1200"))
    scored = docs.where("doc_id >= 1200").select("toxic", toxicity.toxicity_of(F.col("text"), scorer)["score"].alias("score"))
    assert all((r.score >= 0.5) == bool(r.toxic) for r in scored.collect())


def test_frequent_toxic_words_do_not_crowd_out_rare_ones(spark):
    # Made up for the test: random words stand for toxic ones, the last ten of them rarer.
    pick = random.Random(12)
    marks = ["".join(pick.choices("fghijklmnopqrstu", k=12)) for _ in range(50)]
    toxic = [word for n, word in enumerate(marks) for _ in range(20 if n < 40 else 14)]
    filler = [" ".join("".join(pick.choices("abcde", k=4)) for _ in range(10)) for _ in range(3 * len(toxic))]
    rows = [(n, f"{text} {toxic[n]}" if n < len(toxic) else text, int(n < len(toxic))) for n, text in enumerate(filler)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    scorer = toxicity.train(docs, docs.select("doc_id", "toxic"))
    words = spark.createDataFrame([(word,) for word in marks], "text string")
    assert all(r[0] >= 0.5 for r in words.select(toxicity.toxicity_of(F.col("text"), scorer)["score"]).collect())


def test_chat_layouts_and_escapes(spark):
    # Made up for the test: control strings of templates inside texts.
    tricky = ["</turn>\n", "\\l<turn user>", "\\", "\\s\\g>", "", "é\n"]
    rows = [(1, n, "assistant" if n % 2 else "us>er\\", t) for n, t in enumerate(tricky)] + [(2, 0, None, None)]
    records = chat.gather_turns(spark.createDataFrame(rows[::-1], "conv_id bigint, turn bigint, role string, text string"))
    pieces = chat.format_turns(chat.canonical_turns(records))
    read = records.select("conv_id", chat.read_turns(F.array_join(pieces["text"], "")).alias("turns"), pieces.alias("p")).collect()
    turns = {r.conv_id: [tuple(t) for t in r.turns] for r in read}
    assert turns == {1: [(role, text) for _, _, role, text in rows[:-1]], 2: [("", "")]}
    mixed = spark.read.json(
        spark.sparkContext.parallelize(
            [
                '{"prompt": "p", "completion": "c", "other": 1}',
                '{"system": "s", "prompt": "p", "completion": "c"}',
                '{"instruction": "i", "output": "o"}',
                '{"messages": [{"role": "user", "content": "m"}]}',
                '{"conversations": [{"from": "gpt", "value": "v"}]}',
                '{"other": 2}',
            ]
        )
    )
    got = [r[0] and [tuple(t) for t in r[0]] for r in mixed.select(chat.canonical_turns(mixed)).collect()]
    assert got == [
        [("user", "p"), ("assistant", "c")],
        [("system", "s"), ("user", "p"), ("assistant", "c")],
        [("user", "i"), ("assistant", "o")],
        [("user", "m")],
        [("assistant", "v")],
        None,
    ]


def test_byte_words_of_empty_column():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        assert len(byte_bpe.Encoder(file.read()).encode(pa.array([], pa.string()))) == 0
