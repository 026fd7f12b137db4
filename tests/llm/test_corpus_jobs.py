"""Columns of the corpus jobs against libraries and plain Python over the same tables."""

from __future__ import annotations

import hashlib
import os
import struct
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pandas as pd
import pytest

from velado.llm import jobs

SPACE = " \t\n\x0b\f\r"


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


def _texts(folder: str) -> list[tuple[int, str | None]]:
    docs = pd.read_parquet(f"{folder}/documents.parquet", columns=["doc_id", "text"])
    return [(int(i), t if isinstance(t, str) else None) for i, t in docs.itertuples(index=False)]


def _sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def _same(found, expected: list[tuple]) -> None:
    assert Counter(tuple(r) for r in found.collect()) == Counter(expected)


def test_token_counts(spark, folder):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.no_truncation()
    counts = {t: len(library.encode(t or "", add_special_tokens=False).ids) for _, t in _texts(folder)}
    expected = [(i, len((t or "").encode()), counts[t], counts[t] > 2048) for i, t in _texts(folder)]
    _same(jobs.document_token_counts(spark, folder), expected)


def test_token_ids(spark, folder):
    import tiktoken
    from tiktoken.load import load_tiktoken_bpe

    from tests.llm.test_corpus import PATTERN

    ranks = load_tiktoken_bpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = {t: library.encode_ordinary(t or "") for _, t in _texts(folder)}
    expected = [(i, len(ids[t]), _sha(struct.pack(f"<{len(ids[t])}I", *ids[t])), _sha(t or "")) for i, t in _texts(folder)]
    _same(jobs.document_token_ids(spark, folder), expected)


def test_repeated_passages(spark, folder):
    seen, expected = set(), []
    for i, text in sorted(_texts(folder), key=lambda d: d[0]):
        words = [w.decode() for w in (text or "").encode().split()]
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            gone |= {*range(at, at + 20)} if window in seen else set()
            seen.add(window)
        expected.append((i, len(words), len(gone), _sha(" ".join(w for n, w in enumerate(words) if n not in gone))))
    _same(jobs.documents_without_repeats(spark, folder), expected)


def test_common_lines(spark, folder):
    def key(line: str) -> str:
        return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))

    holders = defaultdict(set)
    for i, text in _texts(folder):
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    expected = []
    for i, text in _texts(folder):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        expected.append((i, len(lines), len(lines) - len(kept), _sha("\n".join(kept))))
    _same(jobs.documents_without_common_lines(spark, folder), expected)


def test_near_duplicate_groups(spark, folder):
    sets = {}
    for i, text in _texts(folder):
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[n : n + 4]) for n in range(max(len(words) - 3, 1))} if words else set()
    root = {i: i for i in sets}
    holders = defaultdict(list)
    for i in sorted(sets):
        shared = Counter(j for s in sets[i] for j in holders[s])
        for j, n in shared.items():
            if 100 * n >= 80 * (len(sets[i]) + len(sets[j]) - n):
                a, b = sorted((root[i], root[j]))
                root = {k: a if r == b else r for k, r in root.items()}
        for s in sets[i]:
            holders[s].append(i)
    _same(jobs.near_duplicate_documents(spark, folder), [(i, len(sets[i]), r, i == r) for i, r in root.items()])


def test_shards(spark, folder):
    texts, rows = dict(_texts(folder)), jobs.training_shards(spark, folder).collect()
    assert Counter(r.doc_id for r in rows) == Counter(texts.keys())
    slots, loads, homes = defaultdict(list), Counter(), defaultdict(set)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 16, crc32(data), "bytes", None)
        slots[r.shard].append(r.slot)
        loads[r.shard] += r.size
        homes[texts[r.doc_id] or ""].add(r.shard)
    assert set(slots) <= set(range(40)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    # Equal texts stay together unless they take more than half of a shard's bytes, words or rows.
    copies = Counter(t or "" for t in texts.values())
    weights = {t: np.array([n * (len(t.encode()) + 16), n * (1 + sum(map(t.count, " \n\t\r"))), n]) for t, n in copies.items()}
    small = [t for t in copies if (weights[t] * 80 <= sum(weights.values())).all()]
    assert small and all(len(homes[t]) == 1 for t in small)


def test_held_out_scores(spark, folder):
    docs = pd.read_parquet(f"{folder}/documents.parquet").astype(object).set_index("doc_id")
    held = {int(i): crc32(str(i).encode()) % 5 == 0 for i in docs.index}
    toxic = jobs.document_toxicity(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in toxic} == held and len(toxic) == len(held)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in toxic)
    found = jobs.document_languages(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in found} == held and len(found) == len(held)
    letters = {int(i): isinstance(t, str) and any(c.isalpha() for c in t) for i, t in docs["text"].items()}
    assert all((r.lang_pred == "und") != letters[r.doc_id] and 0 <= r.score <= 1 for r in found)
    right = [r.lang_pred == docs.at[r.doc_id, "lang"] for r in found if r.held_out and letters[r.doc_id] and pd.notna(docs.at[r.doc_id, "lang"])]
    assert sum(right) >= 0.9 * len(right)
