"""SimHash groups, mixing, packing and fingerprints on made-up documents."""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict

import numpy as np
import xxhash
from tokenizers import Tokenizer

from clicktally.llm import lexicon, mixing, packing, simhash
from clicktally.llm.components import components


def test_simhash_groups_match_a_comparison_of_all(docs, texts, none, monkeypatch):
    def print_of(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64(r.encode(), seed=42).intdigest() for r in runs]
        return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))

    prints = {i: print_of(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:
        group = {i: min(group[j] for j in texts if bin(prints[i] ^ prints[j]).count("1") <= 2) for i in texts}
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in texts}
    kept = simhash.one_per_group(docs)
    assert {r.doc_id for r in kept.collect()} == {i for i in texts if group[i] == i} and kept.columns == docs.columns
    assert simhash.near_duplicates(none).count() == 0


def test_crowded_shards_lose_no_link(spark):
    rng = np.random.default_rng(3)
    prints = {int(0x1234567 ^ (1 << int(b))) for b in rng.integers(0, 60, 40)} | {int(x) for x in rng.integers(0, 2**62, 50)}
    rows = [(p, n) for n, p in enumerate(sorted(prints))]
    links = simhash.print_links(spark.createDataFrame(rows, "print long, node long"), tile=4)
    found = {r.node: r.component for r in components(links).collect()}
    group = {n: n for _, n in rows}
    for _ in range(5):
        group = {n: min(group[m] for q, m in rows if bin(p ^ q).count("1") <= 2) for p, n in rows}
    assert {n: found.get(n, n) for _, n in rows} == group


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(99, 98), (7, 7)], "a long, b long")
    assert {r.node: r.component for r in components(chain).collect()} == {i: 0 for i in range(41)} | {98: 98, 99: 98}


def test_mix_reaches_its_targets(docs, texts, none):
    rows = mixing.mixed_words(docs).collect()
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in texts.items()}
    source = {i: [None, "a", "b", "b", "b"][i % 5] for i in texts}
    own, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        assert r["size"] == sizes[r.doc_id] and 0 <= r.taken <= 3 * r["size"]
        own[source[r.doc_id]] += r["size"]
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    total = sum(sizes.values())
    assert len(rows) == len(texts) and abs(sum(target.values()) - total) < 1e-6 * total
    weights, capped = {"a": 5, "b": 2, None: 1}, {}
    while True:  # share out by weight, and set apart what is full
        level = (total - sum(capped.values())) / sum(w for s, w in weights.items() if s not in capped)
        full = {s: 3 * own[s] for s, w in weights.items() if s not in capped and w * level > 3 * own[s]}
        if not full:
            break
        capped |= full
    for s, w in weights.items():
        assert abs(target[s] - capped.get(s, w * level)) < 1e-6 * total
        assert abs(taken[s] - target[s]) < 0.03 * target[s] + 40
    assert sorted(mixing.mixed_words(docs).collect()) == sorted(rows)
    assert mixing.mixed_words(none).count() == 0 and mixing.mixed(docs).columns == docs.columns


def test_small_sources_reach_their_targets(spark):
    # Made-up texts: a source far smaller than a slot beside large ones, and one whose share is under half a text.
    rows = [(i, "word " * 20_000, f"s{i % 3}") for i in range(150)] + [(150, "word " * 300, "tiny")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken, target = defaultdict(int), {}
    for r in mixing.mixed_words(docs).collect():
        source = rows[r.doc_id][2]
        taken[source], target[source] = taken[source] + r.taken, r.target
    assert target["tiny"] == 900 and all(abs(taken[s] - target[s]) <= 0.5 for s in target)
    assert mixing.mixed(docs).where("source = 'tiny'").count() == 3
    three = spark.createDataFrame([(i, "word " * 1000, s) for i, s in enumerate("abc")], docs.schema)
    assert {r.source for r in mixing.mixed(three).collect()} == set("abc")


def test_repeated_rows_count_once_each(spark):
    rows = [(i, f"{i} " * 100, "a") for i in range(20)]
    docs = spark.createDataFrame(rows + rows[:5] * 2, "doc_id long, text string, source string")
    found = mixing.mixed_words(docs).collect()
    assert len(found) == 30 and all(r.taken <= 3 * r["size"] for r in found)
    assert sum(r.taken for r in found) == 3000 and mixing.mixed(docs).count() == 30
    far = spark.createDataFrame([(1, "one two three four", "a")] * 3 + [(2, "five six seven eight", "b")], docs.schema)
    assert sorted(r.doc_id for r in simhash.one_per_group(far).collect()) == [1, 2]


def test_rows_without_an_id_are_mixed(spark):
    rows = [(i if i % 2 else None, f"{i} " * 100, "a") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert sum(r.taken for r in mixing.mixed_words(docs).collect()) == 2000
    assert sorted(r.text for r in mixing.mixed(docs).collect()) == sorted(t for _, t, _ in rows)


def test_packed_pieces_hold_every_token_once(docs, texts, none):
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    ids = {i: coder.encode(t or "", add_special_tokens=False).ids + [1] for i, t in texts.items()}
    rows, sequences, found = packing.packed(docs).collect(), defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length and r.doc_tokens == len(ids[r.doc_id])
        sequences[r.sequence_id].append((r.offset, r.length))
        found[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
    for i, parts in found.items():
        assert [t for _, part in sorted(parts) for t in part] == ids[i]
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == 2048 or end & (end - 1) == 0
    assert set(found) == set(texts) and packing.packed(none).count() == 0


def test_hilbert_neighbours_are_one_step_apart():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = packing.hilbert_key(grid, bits=3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_fingerprints_tell_edits_from_other_texts(docs, texts, none):
    rows = {r.doc_id: r for r in lexicon.compared_with_edits(docs).collect()}
    order = sorted(texts, reverse=True)
    for i, after in zip(order, order[1:] + order[:1]):
        text, start = texts[i] or "", (texts[after] or "")[:len(texts[i] or "") // 2]
        edited = text[:len(text) - len(text) // 2] + start
        assert rows[i].n_chars == len(text)
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= rows[i].near_edited <= 1 and 0 <= rows[i].near_next <= 1
    assert rows[70].fingerprint == rows[71].fingerprint == rows[61].fingerprint and rows[70].near_next < 1
    assert rows[71].near_next == 1  # its next document is its copy
    assert sum(rows[i].near_edited > rows[i].near_next for i in range(60)) > 45
    assert lexicon.compared_with_edits(none).count() == 0
