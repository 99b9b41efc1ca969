"""Corpus operators against plain versions of their rules, on small invented texts."""

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

WORDS = ["the", "river", "Über", "stone", "a", "light", "日本", "field", "of", "it's"]


@pytest.fixture(scope="module")
def docs(spark):
    """Random texts with exact copies, near copies, shared passages, and odd rows."""
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(WORDS) + str(rng.randint(0, 40)) for _ in range(n))  # noqa
    passage = text(60)
    rows = [(i, text(rng.randint(20, 150))) for i in range(60)]
    rows += [(100 + i, rows[i][1]) for i in range(8)]
    rows += [(200 + i, rows[20 + i][1] + " end") for i in range(8)]
    rows += [(300 + i, text(30) + "\n" + passage + "\n" + text(30)) for i in range(6)]
    rows += [(400, None), (401, ""), (402, " \n "), (403, "one two"), (404, "x" * 5000), (405, "one TWO"),
             (None, text(40)), (7, rows[7][1]), (7, "another text with a used id " + text(20))]
    return spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, n_words string")


def _rows(docs):
    return [(r.doc_id, r.text) for r in docs.collect()]


def test_exact_copies(spark, docs):
    from tidemark.llm.exact_dedup import DigestIndex, drop_copies, mark_copies

    rows = _rows(docs)
    groups = {}
    for i, t in rows:
        groups.setdefault(t or "", []).append(i)
    index = DigestIndex(spark)
    for r in mark_copies(docs, index).collect():
        ids = next(g for t, g in groups.items() if hashlib.sha256(t.encode()).digest() == bytes(r.digest))
        known = [i for i in ids if i is not None]
        assert (r.keep_id, r.group_size) == (max(known) if known else None, len(ids)) and r.kept == (r.doc_id == r.keep_id)
    assert mark_copies(docs, index).where("kept").isEmpty()  # a second load brings nothing new
    # A load that failed after it extended the index keeps its texts when it is repeated.
    index = DigestIndex(spark)
    first, again = (sorted(map(str, drop_copies(docs, index, load="monday").collect())) for _ in range(2))
    assert first == again and len(first) == len(groups) and drop_copies(docs, index, load="tuesday").isEmpty()
    kept = drop_copies(docs, DigestIndex(spark))
    assert kept.columns == docs.columns and sorted(r.text or "" for r in kept.collect()) == sorted(groups)


@pytest.mark.parametrize("run, percent", [(3, 90), (5, 80)])
def test_near_copies(docs, run, percent):
    from tidemark.llm.sketch_join import drop_near_copies, similar_documents

    rows, sets = _rows(docs), []
    for _, t in rows:
        words = (t or "").lower().encode().split()
        sets.append({tuple(words[i:i + run]) for i in range(max(1, len(words) - run + 1))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    want = sorted((str(i), len(s), min((x for (x, _), g in zip(rows, group) if g == group[k] and x is not None), default=None))
                  for k, ((i, _), s) in enumerate(zip(rows, sets)) if i is not None)
    found = similar_documents(docs, run=run, percent=percent).collect()
    got = sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in found if r.doc_id is not None)
    assert got == want
    assert drop_near_copies(docs).columns == docs.columns


def test_similar_sets_share_a_signature():
    """Pairs at the limit of the similarity, of all sizes."""
    from tidemark.llm.sketch_join import sketch_signatures

    rng = np.random.default_rng(4)
    for percent in (70, 80, 90):
        for size in [*range(1, 60), *range(60, 2000, 97)]:
            items = rng.integers(0, 1 << 63, 2 * size, np.uint64)
            for more in {0, (100 - percent) * size // percent // 2, (100 - percent) * size // percent}:
                # ``less`` runs of the first set are missing in the second, which has ``more`` others.
                less = int(size - percent * (size + more) / 100 + 1e-9)
                a, b = np.sort(items[:size]), np.sort(items[less:size + more])
                assert not less + more or np.intersect1d(sketch_signatures(a, percent), sketch_signatures(b, percent)).size


def _without_repeated_bytes(rows):
    """What remains of each (id, text) without strings of 100 bytes that start earlier."""
    seen, left = set(), set()
    for i, raw in sorted({(1 << 62 if i is None else i, (t or "").encode()) for i, t in rows}):
        gone = bytearray(len(raw))
        for p in range(len(raw) - 99):
            if raw[p:p + 100] in seen:
                gone[p:p + 100] = b"\1" * 100
            seen.add(raw[p:p + 100])
        left.add((i, bytes(c for c, g in zip(raw, gone) if not g)))
    return left


def test_repeated_substrings(docs):
    from tidemark.llm.suffix_dedup import drop_repeated_substrings

    docs = docs.union(docs.where("doc_id is null or doc_id in (7, 30)"))  # rows that repeat an id and text
    rows = _rows(docs)
    got = [(1 << 62 if r.doc_id is None else r.doc_id, bytes(r.kept)) for r in drop_repeated_substrings(docs).collect()]
    assert set(got) == _without_repeated_bytes(rows) and len(got) == len(rows)


def test_order_of_suffixes_and_names_of_windows():
    """Against plain Python, on short and repetitive texts of every length modulo three."""
    from tidemark.llm.suffix_dedup import least_of, sort_suffixes, stretches

    rng = np.random.default_rng(4)
    for n in [*range(12), 100, 101, 102, 300]:
        for letters in (1, 2, 20):
            text = rng.integers(1, letters + 1, n)
            assert sort_suffixes(text).tolist() == sorted(range(n), key=lambda i: text[i:].tolist())
            for width in (1, 2, 5, 8, 11):
                assert least_of(text, width).tolist() == [min(text[i:i + width]) for i in range(n - width + 1)]
            raw = bytes(text.astype(np.uint8) + 96)
            names, starts, windows, again = stretches(raw, 20)
            assert windows.sum() == max(0, n - 19) and starts.tolist() == (np.cumsum(windows) - windows).tolist()
            named = {}
            for name, start, count, repeats in zip(names, starts, windows, again):
                for at in range(start, start + count):
                    named.setdefault(raw[at:at + 20], []).append((name, repeats))
            for found in named.values():  # equal windows share a name, which tells that it comes again
                assert len(set(found)) == 1 and (len(found) == 1 or found[0][1])


def test_frequent_phrase_in_different_surroundings(spark):
    """Invented texts around one phrase, whose hash is so small that it names every window it lies in."""
    from tidemark.llm.suffix_dedup import NAME_STRETCHES, SPLIT, _settle, drop_repeated_substrings, stretches

    rng = random.Random(3)
    letters = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
    pool = letters(400_000)
    names, starts, _, _ = stretches(pool.encode(), 16)
    at = starts[names.argmin()]
    rows = [(i, letters(90) + pool[at:at + 16] + letters(90)) for i in range(NAME_STRETCHES + 500)]
    rows += [(len(rows) + i, letters(40) + rows[i * 7][1][20:150 + i % 20] + letters(30)) for i in range(200)]
    found = drop_repeated_substrings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, bytes(r.kept)) for r in found} == _without_repeated_bytes(rows)
    # No task sorts all stretches of such a name.
    name = np.repeat([1, 2, 3], [5, NAME_STRETCHES + 1, 5])
    place = np.arange(len(name))
    batch = pa.RecordBatch.from_pydict({"text_id": place, "name": name, "start": place, "end": place + 100, "again": 0 * place,
                                        "digest": place})
    actions = pa.Table.from_batches(_settle(iter([batch]))).to_pydict()
    assert {a for n, a in zip(actions["name"], actions["action"]) if n == 2} == {SPLIT}


def test_repeated_paragraphs(docs):
    from tidemark.llm.paragraph_dedup import drop_repeated_paragraphs

    rows = {r.doc_id: r for r in drop_repeated_paragraphs(docs).collect()}
    assert [rows[300 + i].n_removed >= 1 for i in range(6)] == [False] + [True] * 5
    assert rows[400].text is None and rows[404].n_removed == 0


def test_passages_inside_lines(spark):
    from tidemark.llm.paragraph_dedup import drop_repeated_paragraphs

    rng = random.Random(8)
    words = lambda n: [f"{rng.choice(WORDS)}{rng.randint(0, 10**6)}" for _ in range(n)]
    rows, own = [], {}
    for k, size in enumerate((50, 50, 60, 81, 120)):
        passage = words(size)
        for copy in range(3):
            before, after = words(70), words(90)
            lines = " ".join(passage) if copy < 2 else "\n".join(" ".join(passage[i:i + 9]) for i in range(0, size, 9))
            own[10 * k + copy] = before + after
            rows.append((10 * k + copy, " ".join(before) + " " + lines + " " + " ".join(after)))
    found = {r.doc_id: r for r in drop_repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    seen = set()
    for i, t in rows:
        left = found[i].text.split()
        assert (found[i].text == t) == (i % 10 == 0) == (found[i].n_removed == 0)
        assert set(own[i]) <= set(left)  # nothing else is lost
        runs = {tuple(left[k:k + 50]) for k in range(len(left) - 49)}
        assert not runs & seen
        seen |= runs


def test_tokens_round_trip(docs):
    from tokenizers import Tokenizer

    from tidemark.llm.bpe_automaton import encode_texts
    from tidemark.llm.packing import pack_documents

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    library = Tokenizer.from_str(definition)
    for r in encode_texts(docs, definition).collect():
        assert np.frombuffer(r.tokens, "<u4").tolist() == library.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded == (r.text or "")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    library = Tokenizer.from_str(definition)
    unique = docs.where("doc_id is not null and doc_id != 7")
    pieces, places = {}, {}
    for r in pack_documents(unique, definition).collect():
        pieces.setdefault(r.doc_id, []).append((r.start, bytes(r.tokens)))
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, t in _rows(unique):
        ids = np.frombuffer(b"".join(x for _, x in sorted(pieces[i])), "<u4").tolist()
        assert ids == library.encode(t or "", add_special_tokens=False).ids + [2]
    for place in places.values():
        ends = [0, *np.cumsum([n for _, n in sorted(place)])]
        assert [o for o, _ in sorted(place)] == ends[:-1] and ends[-1] <= 4096


def test_tokens_by_rank(spark, docs):
    import tiktoken

    from tidemark.llm.bpe_rank_queue import PATTERN, RankedVocabulary, encode_by_rank

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), encoding="utf-8") as file:
        definition = file.read()
    vocabulary = RankedVocabulary(definition)
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    for r in encode_by_rank(docs, definition).collect():
        assert r.tokens == library.encode_ordinary(r.text or "") and bytes(r.decoded) == (r.text or "").encode()
    rng = random.Random(6)
    planes = [(0, 0x600), (0x2000, 0x3400), (0xA000, 0xD7FF), (0xE000, 0x1F000)]
    odd = ["".join(rng.choice([chr(rng.randrange(*rng.choice(planes))), " ", "s", "'", "1", "_", "\x1d", "\n"])
                   for _ in range(rng.randint(0, 12))) for _ in range(4000)]
    odd += ["ab" * 20_000, "a" * 3000 + " " * 3000, "<|endoftext|>", "".join(rng.choices("ab", k=5000))]
    tokens, ends = vocabulary.table(odd)
    assert [tokens[a:b].tolist() for a, b in zip(ends, ends[1:])] == [library.encode_ordinary(t) for t in odd]
    assert encode_by_rank(docs.limit(0), definition).count() == 0


def test_sample_resembles_the_target(spark, docs):
    import math
    import re

    from tidemark.llm.importance import nth_largest, resample_to_target

    target = ["light river river " + "stone3 field " * 9, None, "Über 日本"]
    rows = [*_rows(docs), *[(500 + i, "the river " * 12) for i in range(40)], (501, "the river " * 12)]
    runs = []
    for t in [*target, *[t for _, t in rows]]:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        runs.append((len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000
                                  for n in (1, 2, 3) for i in range(len(words) - n + 1)]))
    wanted, ours = ([x for _, r in part for x in r] for part in (runs[:3], runs[3:]))
    gain = {b: math.floor(1000 * math.log((wanted.count(b) + 1) * (len(ours) + 10_000) / ((ours.count(b) + 1) * (len(wanted) + 10_000))))
            for b in {*wanted, *ours}}
    want = []
    for (i, _), (n, r) in zip(rows, runs[3:]):
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in r)
        want.append((n, i, len(r), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    eligible = sorted((x for x in want if x[0] >= 20), key=lambda x: (-x[4], x[1] is None, x[1]))
    ranks = [(*x[1:], k) for k, x in enumerate(eligible[:len(eligible) * 30 // 100], 1)]
    source = spark.createDataFrame(rows, "doc_id long, text string")
    found = [tuple(r) for r in resample_to_target(source, spark.createDataFrame([(t,) for t in target], "text string"),
                                                  percent=30).collect()]
    assert sorted((x for x in found if x[4]), key=lambda x: x[4]) == ranks
    assert sorted(map(str, (x[:4] for x in found))) == sorted(str(x[1:]) for x in want)
    numbers = [5, -3, 5, 1 << 40, -9, 7, 7]
    table = spark.createDataFrame([(n,) for n in numbers], "n long")
    assert [nth_largest(table, table.n, k) for k in range(1, 8)] == sorted(numbers, reverse=True)
    none = resample_to_target(source.limit(0), source)
    assert none.columns == ["doc_id", "n_features", "weight", "score", "rank"] and none.isEmpty()


def _token_bytes(folder):
    """Both tokenizers as functions from a text to (id, bytes) of each token, by their libraries."""
    import json

    import sentencepiece
    from tokenizers import Tokenizer

    from tidemark.llm.bpe_automaton import byte_letters

    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    first, letters = Tokenizer.from_str(definition), byte_letters()
    first.encode_special_tokens = True
    names = {n: t for t, n in json.loads(definition)["model"]["vocab"].items()}
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    second = sentencepiece.SentencePieceProcessor(model_proto=model)

    def piece(n):
        name = second.id_to_piece(n)
        return bytes([int(name[3:5], 16)]) if name.startswith("<0x") else name.replace("▁", " ").encode()

    return (definition, model,
            lambda t: [(n, bytes(letters[c] for c in names[n])) for n in first.encode(" " + t, add_special_tokens=False).ids],
            lambda t: [(n, piece(n)) for n in second.encode(t)])


def _spans(tokens):
    ends = np.cumsum([len(x) for _, x in tokens]).tolist()
    return [(n, a, b) for (n, _), a, b in zip(tokens, [0, *ends], ends)]


@pytest.mark.parametrize("slice_pairs", [4_000_000, 700])
def test_token_alignment(spark, docs, monkeypatch, slice_pairs):
    from tidemark.llm import token_alignment

    monkeypatch.setattr(token_alignment, "SLICE_PAIRS", slice_pairs)
    definition, model, first, second = _token_bytes(os.environ["TOKENIZER_DIR"])
    more = [(600 + k, t) for k, t in enumerate(["a\u2581b", "<|endoftext|> x", "  two  spaces \n", "ǆ ﬁ 𝔘\x00 ①", "日" * 400, " "])]
    rows = [*_rows(docs), *more]
    pairs, want, uses = [], [], {}
    for _, t in rows:
        a, b = (first(t), second(t)) if t else ([], [])
        if any(b"".join(x for _, x in side) != (" " + (t or "")).encode() for side in (a, b)):
            a, b = [], []
        a, b = _spans(a), _spans(b)
        links = [(x, y) for x, s, e in a for y, p, q in b if s < q and p < e]
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = ["|".join(",".join(str(n) for n, s, e in side if lo <= s and e <= hi) for side in (a, b))
                  for lo, hi in zip([0, *cuts], cuts)]
        for link in set(links):
            uses[link] = uses.get(link, 0) + 1
        pairs.append(links)
        want.append((len(a), len(b), len(cuts), len(links), ";".join(groups)))
    best = {}
    for (a, _), n in uses.items():
        best[a] = max(n, best.get(a, 0))
    want = [(str(i), a, b, g, n, sum(uses[x] == best[x[0]] for x in links), sum(uses[x] for x in links), text)
            for (i, _), links, (a, b, g, n, text) in zip(rows, pairs, want)]
    source = spark.createDataFrame(rows, "doc_id long, text string")
    found = token_alignment.align_tokens(source, definition, model)
    got = sorted((str(r[0]), *r[1:]) for r in found.collect())
    assert got == sorted(want)
    assert token_alignment.align_tokens(source.limit(0), definition, model).isEmpty()


def test_aligned_tokens_take_two_bytes_each(spark):
    from tidemark.llm import token_alignment

    definition, model, first, second = _token_bytes(os.environ["TOKENIZER_DIR"])
    texts = ["Tides turn twice a day.", "", None, "naïve  日本 text\n"]
    source = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = token_alignment.tokenize_twice(source, definition, model, "text").orderBy("doc_id").collect()
    assert [(bytes(r.a), bytes(r.b)) for r in found] == [
        tuple(np.array([n for n, _ in tokens(t)], np.uint16).tobytes() if t else b"" for tokens in (first, second))
        for t in texts]
    # A larger vocabulary gets larger numbers.
    packed = token_alignment.pack_tokens(np.array([7, 99_999, 65_536]), np.array([1, 0, 2]), 100_000)
    tokens, sizes = token_alignment.unpack_tokens(packed, 100_000)
    assert (tokens.tolist(), sizes.tolist()) == ([7, 99_999, 65_536], [1, 0, 2])


def test_repetition_and_licences(spark, docs):
    from tidemark.llm.licenses import scan_licenses
    from tidemark.llm.repetition import score_repetition

    for r in score_repetition(docs).collect():
        words = (r.text or "").encode().split()
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        twice = {k for i, x in enumerate(runs) if runs.count(x) > 1 for k in range(i, i + 5)}
        assert (r.n_words, r.n_repeat_words) == (len(words), len(twice))
    texts = ["Licensed under\nCC BY-SA 4.0. All rights reserved.", "GNU Lesser General Public License v3", "mit", None]
    rows = scan_licenses(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert [(r.n_base, r.base_labels, r.labels) for r in rows] == [
        (2, "cc-by,reserved", "cc-by,cc-by-sa,reserved"), (1, "gpl", "gpl,lgpl-3.0"), (0, "", ""), (0, "", "")]


def test_toxicity_finds_words_and_pairs(spark):
    """Invented labels: a text is toxic when it holds the made-up insult "grolp"."""
    from tidemark.llm.toxicity import score_toxicity

    rng = random.Random(2)
    rows = [(i, " ".join([rng.choice(WORDS) for _ in range(30)] + ["grolp"] * (i % 4 == 0))) for i in range(600)]
    docs = spark.createDataFrame([*rows, (None, None)], "doc_id long, text string")
    known = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows if zlib.crc32(str(i).encode()) % 5], "doc_id long, toxic int")
    scored = score_toxicity(docs, known).collect()
    assert all(r.predicted == (r.doc_id is not None and r.doc_id % 4 == 0) for r in scored)
    assert {r.score for r in score_toxicity(docs, known.limit(0)).collect()} == {0.5}


def test_toxicity_of_a_pair_alone(spark):
    """Invented labels: only the made-up words "grolp" and "vint" together are toxic."""
    from tidemark.llm.toxicity import score_toxicity

    rng = random.Random(4)
    rows = [(i, " ".join([rng.choice(WORDS) for _ in range(12)] + ["grolp"] * (i % 4 in (0, 1)) + ["vint"] * (i % 4 in (0, 2))))
            for i in range(2400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows[:2000]], "doc_id long, toxic int")
    scored = score_toxicity(docs, known).where("doc_id >= 2000").collect()
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in scored) >= 0.98 * len(scored)


def test_damage_is_located(spark):
    from tidemark.llm.fixity import audit_replicas

    rows = [(f"a{i % 3}", i * 70_000, f"record {i}") for i in range(200)]
    first = spark.createDataFrame(rows, "archive string, offset long, content string")
    second = spark.createDataFrame([(a, o, "damaged" if o == 700_000 else c) for a, o, c in rows if o != 1_400_000]
                                   + [("a1", 5, "new")], first.schema)
    assert sorted((r.offset, r.finding) for r in audit_replicas(first, second).collect()) == [
        (5, "extra"), (700_000, "changed"), (1_400_000, "missing")]
    assert audit_replicas(first, first).isEmpty()


def test_empty_tables(spark, docs):
    from tidemark.llm import exact_dedup, licenses, paragraph_dedup, repetition, sketch_join, suffix_dedup

    none = docs.limit(0)
    for result in (exact_dedup.drop_copies(none, exact_dedup.DigestIndex(spark)), licenses.scan_licenses(none),
                   paragraph_dedup.drop_repeated_paragraphs(none), repetition.score_repetition(none),
                   sketch_join.similar_documents(none), suffix_dedup.drop_repeated_substrings(none)):
        assert result.count() == 0
