"""Each corpus operator against a plain version of its rule, on small made-up documents."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from playmart.llm import bpe, decontamination, line_dedup, quality_classifier, quality_rules, sharding, simhash, substring_dedup, suffix_dedup, token_counts
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, row string, words string, n long"


def made_up_texts() -> list[str | None]:
    """Invented prose with copies, near copies, shared passages and odd texts."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices(["an", "the", "or", "it", "és", "un", "ka", "Mo"], k=rng.randint(1, 3))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    shared, base = prose(60), prose(150)
    near = []
    for _ in range(12):
        words = base.split()
        words[rng.randrange(150)] = "changed"
        near.append("\n".join(" ".join(words[i : i + 30]) for i in range(0, 150, 30)))
    mixed = [f"{prose(40)}\n{shared}\n{prose(rng.randint(0, 80))}" for _ in range(8)]
    odd = [None, "", " \n\t ", "a", "###", "word " * 80, "x" * 3000, "<|endoftext|> and 'sࡰ", "same\nsame\nsame", prose(6000), "Ünï cödé, 漢字 👩‍💻 " * 9]
    return [base] * 4 + near + mixed + odd + [prose(rng.randint(20, 200)) for _ in range(20)]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "other", None, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def components(n: int, linked) -> list[int]:
    label = list(range(n))
    for i in range(n):
        for j in range(i):
            if label[i] != label[j] and linked(i, j):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


def test_bpe_equals_the_tokenizer(docs, empty, texts):
    path = bpe.tokenizer_file()
    tokenizer = Tokenizer.from_file(path)
    for rows in (bpe.encode_and_decode(docs, path).collect(), bpe.decode(bpe.encode(docs, path), path).collect()):
        assert len(rows) == len(texts)
        for doc, ids, text in rows:
            assert ids == tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids
            assert text == (texts[doc] or "")
    assert bpe.encode(empty, path).count() == 0


def test_simhash_links_all_within_four_bits(docs, empty, texts):
    def plain(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        if not w:
            return 0
        hashes = [xxhash.xxh64_intdigest(" ".join(w[i : i + 4]).encode(), 42) for i in range(max(1, len(w) - 3))]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    want = [plain(t) for t in texts]
    label = components(len(texts), lambda i, j: (want[i] ^ want[j]).bit_count() <= 4)
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (want[i], label[i]) for i in range(len(texts))}
    kept = simhash.keep_representatives(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(label))
    assert sorted(r.doc_id for r in simhash.keep_representatives(docs.union(docs)).collect()) == sorted(set(label))
    assert simhash.near_duplicates(empty).count() == 0


def test_different_texts_with_one_id_are_kept(spark, texts):
    rows = [(i, texts[n], "", "", n) for i, n in ((7, 0), (7, -1), (7, -2), (None, -3), (None, -4), (None, 1), (7, -1))]
    kept = simhash.keep_representatives(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n) for r in kept) == [(0, -4), (0, -3), (7, -2), (7, -1), (7, 0)]


def test_trie_walk_finds_planted_neighbours():
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2**63, 300, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (300, 4)).astype(np.uint64)
    values = np.unique(np.concatenate([centres, centres ^ np.bitwise_xor.reduce(flips, axis=1)]))
    labels = simhash.trie_links(values, np.full(65, 4))
    want = components(len(values), lambda i, j: int(values[i] ^ values[j]).bit_count() <= 4)
    assert labels.tolist() == want


def test_first_line_of_similar_ones_stays(docs, empty, texts):
    places = [(i, p, line_dedup.plain(line)) for i, t in enumerate(texts) for p, line in enumerate((t or "").split("\n")) if line.split()]
    shingles = [{x[a : a + 4] for a in range(len(x) - 3)} for _, _, x in places]
    close = lambda a, b: bool(a and b) and len(a & b) >= 0.8 * len(a | b)
    label = components(len(places), lambda i, j: places[i][2] == places[j][2] or close(shingles[i], shingles[j]))
    removed = {places[i][:2] for i in range(len(places)) if label[i] != i}
    for row in line_dedup.without_repeated_lines(docs).collect():
        text = texts[row.row.doc_id]
        want = None if text is None else "\n".join(line for p, line in enumerate(text.split("\n")) if (row.row.doc_id, p) not in removed)
        assert row.text == want
    assert line_dedup.without_repeated_lines(empty).count() == 0


def test_lines_with_one_changed_character_go(spark):
    """Invented lines of 40 to 80 characters, each followed by a copy with another character in its middle."""
    rng = random.Random(8)
    lines = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n)) for n in range(40, 81)]
    lines.append("copyright 2023 by the example song archive inc")
    edited = [x[: len(x) // 2] + "#" + x[len(x) // 2 + 1 :] for x in lines[:-1]] + [lines[-1].replace("2023", "2024")]
    rows = [(0, "\n".join(lines), "", "", 1), (1, "\n".join(["only here", *edited]), "", "", 1)]
    got = {r.row.doc_id: r.text for r in line_dedup.without_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {0: "\n".join(lines), 1: "only here"}


def test_lines_of_texts_with_one_id_are_told_apart(spark):
    texts = [(1, "a line that two have\nfirst"), (2, "a line that two have\nsecond"), (2, "third\nfourth"), (None, "fifth\nsixth"), (None, "seventh\na line that two have"), (2, "third\nfourth")]
    got = line_dedup.without_repeated_lines(spark.createDataFrame([(i, t, "", "", n) for n, (i, t) in enumerate(texts)], SCHEMA))
    want = ["first", "second", "third\nfourth", "fifth\nsixth", "seventh\na line that two have", "third\nfourth"]
    assert [r.text for r in sorted(got.collect(), key=lambda r: r.row.n)] == want


def test_contamination_equals_a_scan_of_all_windows(spark, docs, empty, texts):
    tokens = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t))
    items = [(1, texts[0][:120]), (2, "a"), (3, None), (4, "..."), (5, texts[16].split("\n")[1]), (6, texts[16].split("\n")[1]), (7, "never seen words here")]
    got = decontamination.find_contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    for row in got.collect():
        w, hit, found = tokens(texts[row.row.doc_id]), set(), set()
        for item, text in items:
            t = tokens(text)
            n = min(13, len(t))
            for window in {tuple(t[k : k + n]) for k in range(len(t) - n + 1)} if n else ():
                for at in range(len(w) - n + 1):
                    if tuple(w[at : at + n]) == window:
                        hit |= set(range(at, at + n))
                        found.add(str(item))
        assert (row.n_words, row.n_hit, row.item_ids) == (len(w), len(hit), sorted(found))
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(w))
    assert decontamination.find_contamination(empty, spark.createDataFrame(items, "item_id long, text string")).count() == 0


def test_token_counts_stitch_documents_over_blocks(spark, tmp_path):
    ids = np.random.default_rng(1).integers(0, 6, 3000).astype("<u2")
    ids.tofile(tmp_path / "a.bin")
    np.array([3] * 50, "<u2").tofile(tmp_path / "b.bin")
    (tmp_path / "c.bin").touch()
    parts = "".join(map(str, ids)).split("5")
    want = [len(x) for x in (parts if parts[-1] else parts[:-1])] + [50]
    for block_bytes in (7, 64, 1 << 20):
        rows = token_counts.document_lengths(spark, str(tmp_path), 5, 2, block_bytes).orderBy("file", "document").collect()
        assert [r.n_tokens for r in rows] == want


def test_classifier_tells_held_out_texts(spark):
    rng = random.Random(2)
    good = lambda: " ".join(rng.choices(["river", "stone", "light", "house", "green"], k=40))
    poor = lambda: " ".join(rng.choices(["$$$", "CLICK!!", "win###", "free&&&"], k=40))
    made = [(i, good() if i % 3 else poor(), bool(i % 3)) for i in range(400)]
    model = quality_classifier.fit(spark.createDataFrame(made[:300], "doc_id long, text string, good boolean"))
    assert all((model.score(t) > 0.5) == g for _, t, g in made[300:])
    odd = spark.createDataFrame([(1, None), (None, ""), (2, "x" * 100_000)], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in quality_classifier.score(odd, model).collect())
    unlabelled = quality_classifier.fit(spark.createDataFrame([], "doc_id long, text string, good boolean"))
    assert unlabelled.score("any") == 0.5


def removed_units(sequences: list, window: int) -> list[list[bool]]:
    seen = Counter(s[i : i + window] for s in sequences for i in range(len(s) - window + 1))
    out = []
    for s in sequences:
        gone = [False] * len(s)
        for i in range(len(s) - window + 1):
            if seen[s[i : i + window]] > 1:
                gone[i : i + window] = [True] * window
        out.append(gone)
    return out


def test_repeated_byte_strings_go(docs, empty, texts):
    data = [(t or "").encode() for t in texts]
    gone = removed_units(data, 200)
    for row in suffix_dedup.remove_repeated_strings(docs).collect():
        flags = gone[row.doc_id]
        assert bytes(row.kept) == bytes(b for b, g in zip(data[row.doc_id], flags) if not g)
        assert (row.n_bytes, row.n_removed) == (len(flags), sum(flags))
        assert row.n_spans == sum(b and not a for a, b in zip([False, *flags], flags))
    assert suffix_dedup.remove_repeated_strings(empty).count() == 0


def test_repeated_word_passages_go(docs, empty, texts):
    data = [tuple(words(t)) for t in texts]
    gone = removed_units(data, 35)
    for row in substring_dedup.remove_repeated_passages(docs).collect():
        assert row.text == " ".join(w for w, g in zip(data[row.doc_id], gone[row.doc_id]) if not g)
        assert (row.n_words, row.n_removed) == (len(data[row.doc_id]), sum(gone[row.doc_id]))
    assert substring_dedup.remove_repeated_passages(empty).count() == 0


@pytest.mark.parametrize("remove", [suffix_dedup.remove_repeated_strings, substring_dedup.remove_repeated_passages, line_dedup.without_repeated_lines, simhash.keep_representatives])
def test_what_to_remove_is_broadcast_only_below_the_threshold(spark, docs, remove):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = remove(docs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


@pytest.mark.parametrize("rows_per_range", [4, 200_000])
def test_shards_are_even_and_slots_gapless(docs, empty, texts, rows_per_range):
    rows = sharding.assign_shards(docs, 5, rows_per_range=rows_per_range).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    size = lambda t: len((t or "").encode()) + 16
    assert all((r.size, r.text_crc32) == (size(texts[r.doc_id]), zlib.crc32((texts[r.doc_id] or "").encode())) for r in rows)
    total, largest = sum(map(size, texts)), max(map(size, texts))
    for shard in {r.shard for r in rows}:
        mine = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in mine) == list(range(len(mine)))
        assert abs(sum(r.size for r in mine) - total / 5) <= largest
    assert sharding.assign_shards(empty, 5).count() == 0


def test_quality_measures_and_cascade(docs, empty, texts):
    measured = docs.select("doc_id", *(make(F.col("text")).alias(name) for name, make in quality_rules.MEASURES.items()))
    for row in measured.collect():
        text = texts[row.doc_id] or ""
        w = words(text)
        grams = list(zip(w, w[1:], w[2:]))
        seen = Counter(grams)
        covered = {i + k for i, g in enumerate(grams) if seen[g] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if words(x)]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
        assert (row.n_symbols, row.n_dup_lines) == (sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)))
    good = quality_rules.keep_good(docs)
    assert good.columns == docs.columns
    kept = {r.doc_id for r in good.collect()}
    assert kept == {r.doc_id for r in measured.where(quality_rules.first_broken(list(quality_rules.RULES), F.col).isNull()).collect()}
    assert 0 in kept and texts.index("###") not in kept
    assert quality_rules.keep_good(empty).count() == 0


def test_report_leaves_measures_not_shown_to_the_cascade(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    report = quality_rules.quality_report(spark, str(tmp_path))
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert "AS n_words" in plan and "AS n_capitals" not in plan and "AS n_lines" not in plan
    good = {r.doc_id for r in quality_rules.keep_good(docs).collect()}
    assert {r.doc_id for r in report.where("kept").collect()} == good


def test_digest_of_ids_is_little_endian(docs, texts):
    path = bpe.tokenizer_file()
    row = next(bpe.digests(iter(bpe.encode_and_decode(docs.where("doc_id = 0"), path).toArrow().to_batches())))
    ids = Tokenizer.from_file(path).encode(texts[0], add_special_tokens=False).ids
    assert row["ids_sha256"][0].as_py() == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()


def test_most_changed_lines_meet_in_a_band():
    """Invented lines with random changes that leave a similarity of 0.8 or more."""
    rng = random.Random(12)
    shingles = lambda x: {x[i : i + 4] for i in range(len(x) - 3)}
    pairs = []
    while len(pairs) < 2000:
        line = "".join(rng.choices("abcdefghijklmnop ", k=rng.randint(40, 400)))
        other = list(line)
        for _ in range(max(1, len(line) // 45)):
            other[rng.randrange(len(line))] = "#"
        other = "".join(other)
        if len(shingles(line) & shingles(other)) >= 0.8 * len(shingles(line) | shingles(other)):
            pairs.append((line, other))
    met = (line_dedup.band_keys([a for a, _ in pairs]) == line_dedup.band_keys([b for _, b in pairs])).any(axis=1)
    assert met.mean() > 0.95


def test_columns_of_any_name_and_long_texts_pass_the_pipeline(spark, texts, tmp_path):
    """The made-up texts with columns named like those that stages use, and one text of over 200,000 bytes."""
    pipeline = pytest.importorskip("corpus_pipeline")
    rng = random.Random(4)
    long = " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(30_000))
    rows = [(i, t, "of", "left", "name") for i, t in enumerate([*texts, long, long])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, of string, _left string, name string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, texts[-1])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "of", "_left", "name"]
    kept = {r.doc_id: r.text for r in pipeline.run(spark, str(tmp_path)).collect()}
    assert kept[len(texts)] == long and 0 in kept
    # Copies lose all their lines, and one of the documents left empty stands for them.
    assert [i for i, text in kept.items() if not text] == [1]
    assert not {len(texts) + 1, len(texts) - 1, texts.index(None), texts.index(""), 2, 3} & kept.keys()
