"""Run detection, recursive BPE and token alignment against plain versions, on small made-up documents."""

from __future__ import annotations

import hashlib
import json
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from playmart.llm import bpe, periodic_runs, recursive_bpe, token_alignment
from playmart.llm.word_table import WordTable
from tests.llm.test_operators import SCHEMA, made_up_texts

TEXTS = [*made_up_texts(), "x" * 3000, "=" * 700, " " * 900, "漢字" * 90, "a  b ", "ﬁ ligature", "▁ <s> <|endoftext|>", "tick tock " * 2500]


@pytest.fixture(scope="module")
def docs(spark):
    """Two rows share an id and one has none; ``words``, ``row`` and ``n`` are names that operators might use."""
    rows = [(i, t, "other", None, i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(6, 4 * period):
                found.setdefault((start, at + period - start), period)
            at += 1
    return sorted((*place, period) for place, period in found.items())


def runs(rows) -> list[tuple[int, int, int]]:
    return [tuple(r) for r in rows]


def test_runs_equal_a_search_of_all_periods(spark, docs, empty):
    rng = random.Random(6)
    loops = [" ".join(w for _ in range(3) for w in (rng.choices("abc", k=rng.randint(1, 9)) * rng.randint(1, 9))) for _ in range(150)]
    texts = TEXTS[:-1] + loops
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    for row in periodic_runs.find_runs(rows).collect():
        words = (texts[row.doc_id] or "").encode().split()
        want = plain_runs(words)
        gone = {i for start, length, period in want for i in range(start + period, start + length)}
        assert (row.n_words, runs(row.runs)) == (len(words), want)
        assert row.text.encode() == b" ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodic_runs.find_runs(empty).count() == 0


def test_run_report_names_the_run_with_most_periods(spark):
    texts = ["a b " * 4 + "c " * 6, "one two", None]
    got = {r.doc_id: r for r in periodic_runs.run_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert tuple(got[0]) == (0, 2, 8, 6, 1, 6000, sha("0,8,2\n8,6,1\n"), sha("a b c"))
    assert tuple(got[1]) == (1, 0, None, None, None, None, sha(""), sha("one two"))
    assert tuple(got[2]) == (2, 0, None, None, None, None, sha(""), sha(""))


def test_recursive_encoding_equals_the_library(docs, empty):
    path = recursive_bpe.vocabulary_file()
    library = tiktoken.Encoding("own", pat_str=recursive_bpe.WORDS.pattern, mergeable_ranks=recursive_bpe.read_ranks(path), special_tokens={})
    want = {i: library.encode_ordinary(t or "") for i, t in enumerate(TEXTS)}
    rows = recursive_bpe.decode(recursive_bpe.encode(docs, path), path).collect()
    assert {r.doc_id: r.ids for r in rows} == want
    assert {r.doc_id: bytes(r.data) for r in rows} == {i: (t or "").encode() for i, t in enumerate(TEXTS)}
    for row in recursive_bpe.encoded_digests(docs, path).collect():
        assert row.n_tokens == len(want[row.doc_id])
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, want[row.doc_id])).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((TEXTS[row.doc_id] or "").encode()).hexdigest()
    assert recursive_bpe.encode(empty, path).count() == recursive_bpe.encoded_digests(empty, path).count() == 0


def test_word_table_starts_anew_when_full():
    asked = []
    table = WordTable(lambda words: asked.append(len(words)) or pa.array([[len(w), 0] for w in words.to_pylist()], pa.list_(pa.int32())), most=3)
    for words in (["a", "bb", "a"], ["bb", "ccc"], ["a", "dddd", "a"], []):
        assert table.ids_of(pa.array(words, pa.string())).to_pylist() == [[len(w), 0] for w in words]
    assert asked == [2, 2, 2]


@pytest.mark.parametrize("steps", [1, 3, 7, 1024])
def test_merge_pieces_give_all_overlaps(steps):
    rng = np.random.default_rng(1)
    for length in range(1, 60):
        one, other = (np.unique(np.append(rng.integers(1, length + 1, length // k), length)) for k in (2, 3))
        i, j, last_i, last_j = token_alignment.overlaps(one, other, steps)
        starts = [np.append(0, x[:-1]) for x in (one, other)]
        assert list(zip(i, j)) == [(a, b) for a in range(len(one)) for b in range(len(other)) if max(starts[0][a], starts[1][b]) < min(one[a], other[b])]
        assert one[last_i].tolist() == other[last_j].tolist() == sorted(set(one.tolist()) & set(other.tolist()))


def plain_alignment(text: str | None, tokenizer, model, pieces) -> tuple[int, int, list, list]:
    """Number of tokens of both kinds, groups as text, and links, by stepping through both sequences."""
    one, other = tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids, model.encode(text or "")
    name = lambda i: bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
    sides = [[pieces[i] for i in one], [name(i) for i in other]]
    if not text or not b"".join(sides[0]) == b"".join(sides[1]) == (" " + text).encode():
        return 0, 0, [], []
    ends = [np.cumsum([len(x) for x in side]) for side in sides]
    groups, links, i, j, a, b = [], [], 0, 0, [], []
    while i < len(one):
        links.append((one[i], other[j]))
        a, b = a or [one[i]], b or [other[j]]
        move = np.sign(ends[0][i] - ends[1][j])
        if move == 0:
            groups.append(f"{','.join(map(str, a))}|{','.join(map(str, b))}")
            a, b = [], []
        i, j = i + (move <= 0), j + (move >= 0)
        if move < 0:
            a.append(one[i])
        elif move > 0:
            b.append(other[j])
    return len(one), len(other), groups, links


def test_alignment_equals_stepping_through_both(spark, docs, empty):
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    tokenizer, model = Tokenizer.from_file(bpe.tokenizer_file()), sentencepiece.SentencePieceProcessor(model_file=model_path)
    tokenizer.encode_special_tokens = True
    with open(bpe.tokenizer_file(), encoding="utf-8") as file:
        pieces = bpe.byte_pieces(json.dumps(json.load(file)))
    want = [plain_alignment(t, tokenizer, model, pieces) for t in TEXTS]
    held = Counter(pair for *_, links in want for pair in set(links))
    most = {}
    for (a, _), n in held.items():
        most[a] = max(n, most.get(a, 0))
    aligned = token_alignment.written(token_alignment.align(docs, bpe.tokenizer_file(), model_path), "aligned")
    rows = token_alignment.with_link_totals(aligned).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        n_a, n_b, groups, links = want[row.doc_id]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links, row.groups) == (n_a, n_b, len(groups), len(links), ";".join(groups))
        assert (row.n_best, row.count_sum) == (sum(held[x] == most[x[0]] for x in links), sum(held[x] for x in links))
    assert {row.doc_id for row in rows if not row.n_a} >= {TEXTS.index(None), TEXTS.index("")}
    nothing = token_alignment.written(token_alignment.align(empty, bpe.tokenizer_file(), model_path), "aligned")
    assert token_alignment.with_link_totals(nothing).count() == 0
