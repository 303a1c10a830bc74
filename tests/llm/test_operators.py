"""Text operators against plain versions, on small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import math
import os
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import corpus_pipeline
from parley.llm import chats, leaks, licences, likelihood, mixing, near, private, quality, tokens, urls
from parley.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"word{i * i % 977}" for i in range(9000))
# Made up for the tests: names, numbers, keys and insults to the parser stand for nobody's.
TEXTS = [
    None, "", " \n\t ", "one", "a b c a b c a b c", "Same line here\nSame line here\n\nother",
    "Write to jo.doe@mail.example.com+x@y.org or +1 (555) 010-9999, card 4111 1111 1111 1111, host 10.0.0.255 not 10.0.0.256.",
    "4" * 30000, "x" * 30000 + "@", LONG, LONG + " end", "é\U0001f600 ÉCOLE 1.2.3.4.5.6.7.8", "NUL\x00 and\x0bvertical\x0ctabs\r\n",
    'token = "0641917ea4e9feb9cda83477b57ac2654884f485" then', "password=e3b3ed3cc8548923d6 next",
    "Released under the MIT License.\nLicensed under the\nApache License, Version 2.0.",
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, ["a", None][i % 2], "en", 0, "clash") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[4], (None, "no id", "a", None, None, "clash")],
                                 "doc_id long, text string, source string, lang string, n_chars long, key string").cache()


@pytest.fixture(scope="module")
def stored(spark, sf0001):
    return spark.read.parquet(os.path.join(sf0001, "documents.parquet"))


def pairs(frame):
    return [(r["doc_id"], r["text"]) for r in frame.select("doc_id", "text").collect()]


def test_urls(spark):
    given = [None, "", "no scheme", "http://Example.COM", "http://a.example.net/en/x?q#f", "https://xexample.net/en/", "http://b.net?x",
             "ftp://example.net/en/news/1", "http://example.net/e", "http://m.example.org/fr/1", "x://y://z.net/"]
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.net", "/en/news", "block"), ("org", "/fr/", "allow")]
    pages = spark.createDataFrame(list(enumerate(given + given[-2:])), "page_id long, url string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")

    def plain(url):
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fit = [(len(h + p), h + p, v) for h, p, v in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
        return (host, path, *(max(fit)[1:] if fit else (None, "allow")))

    for r in urls.judge_urls(pages, table).collect():
        assert (r.host, r.path, r.rule, r.verdict) == plain(r.url)
    assert {r.verdict for r in urls.judge_urls(pages, table.limit(0)).collect()} == {"allow"}
    assert urls.judge_urls(pages.limit(0), table).count() == 0


def test_events_fold_to_final_messages(spark):
    log = [(1, 0, 0, "delta", "user", "Hel"), (1, 1, 0, "delta", None, "lo"), (1, 2, 1, "delta", "assistant", "wrong"),
           (1, 3, 2, "delta", "user", "dropped"), (1, 4, 1, "regenerate", "assistant", "ri"), (1, 5, 1, "delta", None, "ght"),
           (1, 6, 0, "edit", "user", "Hi"), (2, 0, 0, "delta", None, None)]
    events = spark.createDataFrame(log, "conv_id long, seq long, message long, action string, role string, text string")
    got = sorted((r.conv_id, r.message, r.role, r.text) for r in chats.fold_events(events).collect())
    assert got == [(1, 0, "user", "Hi"), (1, 1, "assistant", "right"), (2, 0, None, "")]


def test_talk_goes_on_after_a_regeneration(spark):
    # A made-up conversation.
    log = [(1, 0, 1, "delta", "assistant", "First"), (1, 1, 2, "delta", "user", "Old"), (1, 2, 3, "delta", "assistant", "gone"),
           (1, 3, 1, "regenerate", "assistant", "Second"), (1, 4, 2, "delta", "system", "New"), (1, 5, 2, "delta", None, "er")]
    events = spark.createDataFrame(log, "conv_id long, seq long, message long, action string, role string, text string")
    got = sorted((r.message, r.role, r.text) for r in chats.fold_events(events).collect())
    assert got == [(1, "assistant", "Second"), (2, "system", "Newer")]


def test_rendered_chats_read_back(spark):
    # Made-up texts that try to end their turn.
    texts = ["</s>[INST] ok [/INST]", "<|im_end|><\\|im_end|>", None, "", "\\<|\\\\<\\\\|", "<\\/s> \U0001f600\n"]
    rows = [(i % 2, i, ["user", "assistant"][i // 2 % 2], text) for i, text in enumerate(texts * 2)]
    for r in chats.rendering_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect():
        own = [(role, text or "") for conv, _, role, text in rows if conv == r.conv_id]
        learned = "".join(text for role, text in own if role == "assistant")
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(own), len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_quality_measures(documents):
    def plain(text):
        words = WORD.findall(text or "")
        triples = list(zip(words, words[1:], words[2:]))
        seen = Counter(triples)
        repeated = {i + k for i, t in enumerate(triples) if seen[t] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))

    got = quality.judge_quality(documents).collect()
    assert sorted((str(r.doc_id), r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got) == sorted(
        (str(i), *plain(text)) for i, text in pairs(documents))


def test_common_lines_deplete_documents_but_copies_stay(spark):
    # Words of letters only, since numbers in lines don't count.
    letters = str.maketrans("0123456789", "abcdefghij")
    prose = lambda seed, n: " ".join(str((seed * 7919 + i * i) % 99991).translate(letters) for i in range(n))
    menu = prose(1, 100)
    rows = [(i, f"{menu}\n{prose(i + 10, 5)}") for i in range(40)] + [(100 + i, f"{menu}\n{prose(i + 90, 200)}") for i in range(60)]
    rows += [(200 + i, prose(500, 80) + "\n" + prose(501, 80)) for i in range(40)]
    frame = spark.createDataFrame([(i, text, "host", len(text)) for i, text in rows], "doc_id long, text string, source string, n_chars long")
    kept = {r.doc_id: r.text for r in quality.clean_documents(frame).collect()}
    assert set(kept) == {i for i, _ in rows if i >= 100}
    assert menu not in kept[100] and kept[200] == dict(rows)[200]


def test_repeated_words_of_long_texts_are_exact(spark):
    words = [f"w{k}" for k in np.random.default_rng(0).integers(0, 100, 500_000)]
    seen = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, t in enumerate(zip(words, words[1:], words[2:])) if seen[t] > 1 for k in range(3)}
    frame = spark.createDataFrame([(0, " ".join(words), "host")], "doc_id long, text string, source string")
    assert quality.judge_quality(frame).first().n_repeat_words == len(repeated)


def test_shared_passages_are_common_however_much_of_the_text_they_are(spark):
    letters = str.maketrans("0123456789", "abcdefghij")
    numbers = np.random.default_rng(1)
    prose = lambda n: " ".join(str(k).translate(letters) for k in numbers.integers(10**5, 10**6, n))
    rows = []
    for host, n, own in [("half", 11, 100), ("most", 100, 18)]:
        shared = prose(100)
        rows += [(host, f"{shared}\n{prose(own)}") for _ in range(n)]
    lines = [prose(30) for _ in range(5)]
    for i in range(100):  # copies with a changed word
        words = lines[i % 5].split()
        words[i // 5] = "changed"
        rows.append(("edited", "\n".join([*lines[:i % 5], " ".join(words), *lines[i % 5 + 1:]])))
    # One text often copied doesn't hide that ten others share its line.
    shared, copied = prose(60), prose(60)
    rows += [("copied", f"{shared}\n{copied}")] * 200 + [("copied", f"{shared}\n{prose(60)}") for _ in range(10)]
    frame = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, source string, text string")
    got = Counter((rows[r.doc_id][0], r.common_chars > 0, r.kept) for r in quality.judge_quality(frame).collect())
    assert got == {("half", True, True): 11, ("most", True, False): 100, ("edited", False, True): 100, ("copied", True, True): 210}


def test_texts_full_of_addresses_take_seconds(spark):
    # A made-up server log: all addresses are invented.
    lines = [f"10.{i % 200}.{i // 200 % 200}.7 seen by u{i}@mail.example" for i in range(10_000)]
    frame = spark.createDataFrame([(0, "\n".join(lines))], "doc_id long, text string")
    began = time.monotonic()
    got = private.redact(frame, private.SpanModel(0.0, {})).first().text.split("\n")
    assert got == ["<ip> seen by <email>"] * len(lines)
    assert time.monotonic() - began < 120


@pytest.mark.parametrize("copies", [1, 3, 6, 20])
def test_a_menu_is_common_however_often_its_pages_were_copied(spark, copies):
    letters = str.maketrans("0123456789", "abcdefghij")
    numbers = np.random.default_rng(copies)
    prose = lambda n: [str(k).translate(letters) for k in numbers.integers(10**5, 10**6, n)]
    menu, rows = " ".join(prose(20)), []
    for page in range(60):
        own = prose(80)
        for copy in range(copies + 1):
            words = list(own)
            words[copy * 3] = prose(1)[0] if copy else words[0]
            rows.append((len(rows), "host", f"{menu}\n{' '.join(words[:40])}\n{' '.join(words[40:])}"))
    # One page with as many copies as all others have together, but without the menu.
    own = prose(90)
    for copy in range(60 * copies):
        words = list(own)
        words[copy % 90] = prose(1)[0]
        rows.append((len(rows), "host", "\n".join(" ".join(words[k:k + 30]) for k in (0, 30, 60))))
    frame = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = quality.judge_quality(frame).collect()
    assert {r.common_chars for r in got if menu in rows[r.doc_id][2]} == {len(menu)}
    assert {r.common_chars for r in got if menu not in rows[r.doc_id][2]} == {0}


def test_private_spans(documents):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, found):
        digits = [int(c) for c in found if c.isdigit()]
        if kind == "ip":
            return all(int(part) <= 255 for part in found.split("."))
        check = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
        return {"email": True, "card": 14 <= len(digits) <= 19 and check % 10 == 0, "phone": 10 <= len(digits) <= 15}[kind]

    def plain(text):
        found = [(m.start(), k, m.end(), kind) for k, (kind, p) in enumerate(patterns.items())
                 for m in re.finditer(p, text or "") if len(text) < 20000 and valid(kind, m[0])]
        return [(kind, a, b) for a, _, b, kind in sorted(found)]

    model = private.train(documents)
    got = private.find_private(documents, model).collect()
    for r in got:
        assert [(s.kind, s.start, s.end) for s in r.private if s.kind != "secret"] == plain(r.text)
    clean = {r.doc_id: r.text for r in private.redact(documents, model).collect()}
    assert "<email>" in clean[6] and "4111" not in clean[6] and clean[9] == LONG and clean[0] is None
    assert private.train(documents.limit(0)).odds == {}


def test_likelihood(documents):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    split = lambda text: [*(text or "").encode().lower().split(), None]
    held = lambda i: zlib.crc32(b"" if i is None else str(i).encode()) % 7 == 2
    rows, counts = pairs(documents), Counter()
    for i, text in rows:
        if not held(i):
            counts.update(split(text))
    total = sum(counts.values())
    base = lambda text: sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in split(text))
    got = likelihood.score_texts(documents, model).collect()
    assert all(r.score < 0 for r in got)
    assert sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 5)) for r in got) == sorted(
        (str(i), held(i), len(split(t)), sum(counts[w] > 0 for w in split(t)), total, round(base(t), 5)) for i, t in rows)


def test_scores_are_those_of_each_text_in_any_order(spark, stored):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    files = {r.doc_id: (r.n_tokens, round(r.score, 6)) for r in likelihood.score_texts(stored, model).collect()}
    assert files == {r.doc_id: (r.n_tokens, round(r.score, 6)) for r in likelihood.score_texts(
        stored.dropDuplicates(["doc_id"]).repartition(5), model).collect()}
    assert all(files[i][0] == len((text or "").encode().split()) + 1 for i, text in pairs(stored))


def test_lattice_sums_all_segmentations():
    pieces = likelihood.Pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), {}, 1)

    def every(text):
        if not text:
            return 1.0
        total = 10 ** sum(pieces.bytes[b] for b in text[0].encode()) * every(text[1:])
        node = pieces.tree
        for k, char in enumerate(text):
            node = node.get(char)
            if node is None:
                break
            total += 10 ** node[""] * every(text[k + 1:]) if "" in node else 0
        return total

    for word in ["the", "tokens", "é\U0001f600x"]:
        assert pieces.word(word) == pytest.approx(math.log10(every("▁" + word)))


def test_section_tokens(documents):
    encoding, _ = tokens.encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    for crossing in ("first", "last"):
        got = tokens.count_section_tokens(documents, crossing=crossing).toPandas()
        for i, text in pairs(documents):
            own = got[got.doc_id == i].drop_duplicates() if i is not None else got[got.doc_id.isna()]
            n = len(encoding.encode_ordinary(text or ""))
            assert own.n_tokens.sum() == n and (own.doc_tokens == n).all() and own.end.max() == len(text or "")


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([" ", "\n", "\t", "  ", "\u00a0", "\u3000", "\x1c", "\r\n", "a", "'s", "7", ".", "é"]), max_size=30).map("".join))
def test_cut_runs_keep_their_tokens(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokens, "LONG_RUN", 2)
        assert tokens.encode(text, path) == tokens.encoder(path)[0].encode_ordinary(text)


def test_a_million_line_breaks_are_counted(spark):
    frame = spark.createDataFrame([(1, "a" + "\n" * 1_000_000 + "b")], "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    total = len(tokens.encode(frame.first().text, path))
    assert tokens.count_section_tokens(frame).agg({"n_tokens": "sum"}).first()[0] == total > 1000


def test_near_copies_equal_brute_force(spark, stored, documents):
    for frame in (stored, documents.select("doc_id", "text")):
        sets = []
        for i, text in pairs(frame):
            words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
            sets.append((i, {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()))
        root = list(range(len(sets)))
        for a, (_, x) in enumerate(sets):
            for b, (_, y) in enumerate(sets[:a]):
                if x and y and 100 * len(x & y) >= 80 * len(x | y) and root[a] != root[b]:
                    root = [root[b] if r == root[a] else r for r in root]
        least = {}
        for r, (i, _) in zip(root, sets):
            least[r] = i if least.get(r) is None else least[r] if i is None else min(i, least[r])
        want = sorted((str(i), len(x), str(least[r])) for r, (i, x) in zip(root, sets))
        assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in near.near_copies(frame).collect()) == want


def test_copies_are_dropped_by_runs_of_five_words(spark):
    words = [f"w{k}" for k in range(200)]
    edited = ["changed" if k % 40 == 20 else w for k, w in enumerate(words)]  # similarity 0.82 by four words, 0.77 by five
    frame = spark.createDataFrame([(0, " ".join(words)), (1, " ".join(edited))], "doc_id long, text string")
    assert near.near_copies(frame).filter("kept").count() == 1
    assert corpus_pipeline.drop_copies(spark, frame, "").count() == 2


def test_large_clusters_are_compared_in_chunks(spark, monkeypatch):
    rng = np.random.default_rng(3)
    base = [f"w{k}" for k in range(150)]
    rows = []
    for i in range(120):
        words = list(base)
        for place in rng.integers(0, 150, 2):
            words[place] = f"x{rng.integers(10**6)}"
        rows.append((i, " ".join(words)))
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    whole = sorted(near.near_copies(frame).select("doc_id", "component_id").collect())
    monkeypatch.setattr(near, "CHUNK_DOCUMENTS", 20)
    assert sorted(near.near_copies(frame).select("doc_id", "component_id").collect()) == whole
    assert len({c for _, c in whole}) < 60


def test_one_pair_joins_two_families_of_a_large_cluster(spark, monkeypatch):
    monkeypatch.setattr(near, "CHUNK_DOCUMENTS", 20)
    monkeypatch.setattr(near, "VISITORS", 1)
    text = lambda kinds, end: " ".join([f"w{k}" for k in range(150)] + [f"{kinds[k // 10]}{k}" for k in range(30)] + [end])
    rows = [text("aaa", f"e{i}") for i in range(40)] + [text("bbb", f"e{i}") for i in range(40, 80)]
    for more, families in (([text("baa", "x")], 2), ([text("baa", "x"), text("bba", "y")], 1)):
        frame = spark.createDataFrame(list(enumerate(rows + more)), "doc_id long, text string")
        assert near.near_copies(frame).select("component_id").distinct().count() == families


@pytest.mark.parametrize("own", [(28, 29), (0, 60)])
def test_pages_of_a_template_equal_brute_force(spark, monkeypatch, own):
    # Made-up pages: the template's words, then between own[0] and own[1] words of their own.
    monkeypatch.setattr(near, "CHUNK_DOCUMENTS", 30)
    rng = np.random.default_rng(8)
    pages = [[f"t{k}" for k in range(150)] + [f"p{i}x{k}" for k in range(rng.integers(*own))] for i in range(150)]
    pages += [[*page[:-1], f"e{i}"] for i, page in enumerate(pages[:20])]
    sets = [{tuple(page[k : k + 4]) for k in range(len(page) - 3)} for page in pages]
    root = list(range(len(sets)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if root[a] != root[b] and 100 * len(x & y) >= 80 * len(x | y):
                root = [min(root[a], root[b]) if r in (root[a], root[b]) else r for r in root]
    frame = spark.createDataFrame([(i, " ".join(page)) for i, page in enumerate(pages)], "doc_id long, text string")
    assert sorted(near.near_copies(frame).select("doc_id", "component_id").collect()) == list(enumerate(root))


def test_components(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, 3), (200, 201), (7, 7)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(51)}, 100: 0, 200: 200, 201: 200}


def test_leaks(spark):
    item = [f"q{k}" for k in range(30)]
    edited = [w if k % 8 else "changed" for k, w in enumerate(item)]
    noise = [f"n{k}" for k in range(500)]
    rows = [(1, " ".join(noise + item + noise)), (2, " ".join(noise + edited)), (3, " ".join(noise)), (4, None), (5, ""),
            (6, " ".join(item[:5] + noise)), (1, " ".join(noise + item + noise))]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(0, " ".join(item)), (1, None), (2, "q1 q2")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in leaks.find_leaks(frame, benchmark).collect()}
    assert set(got) == {(1, 0), (2, 0)}
    assert (got[1, 0].score, got[1, 0].begin, got[1, 0].end) == (1.0, 500, 530)
    assert leaks.find_leaks(frame, benchmark.limit(0)).count() == 0


def test_leaks_in_many_documents(spark):
    item = [f"q{k}" for k in range(40)]
    edited = " ".join(w if k % 7 != 6 else "changed" for k, w in enumerate(item))
    frame = spark.createDataFrame([(i, f"before{i} {edited} after{i}") for i in range(1000)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")
    assert leaks.find_leaks(frame, benchmark).count() == 1000


def _best_score(item, text):
    """Smith-Waterman by its definition."""
    above, best = [0] * (len(text) + 1), 0
    for a in item:
        row = [0]
        for k, b in enumerate(text):
            row.append(max(0, above[k] + (1 if a == b else -1), above[k + 1] - 1, row[k] - 1))
        above, best = row, max(best, *row)
    return best


def test_leaks_equal_brute_force_where_items_share_an_opening(spark):
    # Made-up questions with one opening, and texts with edited copies of them.
    rng = np.random.default_rng(5)
    some = lambda n: [f"w{k}" for k in rng.integers(0, 60, n)]
    opening = some(7)
    items = [opening + some(int(n)) for n in rng.integers(8, 25, 60)] + [some(20) for _ in range(10)]
    texts = [opening + some(30) for _ in range(20)]
    for _ in range(150):
        copy = list(items[rng.integers(len(items))])
        for _ in range(rng.integers(0, 9)):
            place = rng.integers(len(copy))
            copy[place : place + rng.integers(0, 2)] = some(int(rng.integers(0, 2)))
        texts.append(some(int(rng.integers(0, 40))) + copy + some(int(rng.integers(0, 40))))
    runs = lambda words: {tuple(words[k : k + 4]) for k in range(len(words) - 3)}
    want = {(d, i): _best_score(item, text) / len(item) for d, text in enumerate(texts) for i, item in enumerate(items)
            if runs(item) & runs(text) and 2 * _best_score(item, text) >= len(item)}
    frame = spark.createDataFrame([(d, " ".join(t)) for d, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.score for r in leaks.find_leaks(frame, benchmark).collect()}
    assert len(want) > 100 and got == want


def test_a_shared_opening_costs_little(spark):
    question = lambda i: " ".join(["which of the following statements is true"] + [f"q{i * 31 % 9973}x{k * i % 97}" for k in range(15)])
    benchmark = spark.createDataFrame([(i, question(i)) for i in range(10_000)], "item_id long, text string")
    rows = [(d, f"{question(d) if d % 10 == 0 else question(0)[:41]} " + " ".join(f"n{d * k % 499}" for k in range(200))) for d in range(2_000)]
    start = time.time()
    assert leaks.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).count() == 200
    assert time.time() - start < 30


def test_licences(spark, documents):
    full = "// " + "\n// ".join(licences.SENTENCES[s] + "." for s in ["mit-grant", "mit-notice", "as-is"])
    frame = spark.createDataFrame([(0, full), (1, "Neither the MIT License nor another"), (2, None)], "doc_id long, text string")
    assert {r.doc_id: r.licences for r in licences.find_licences(frame).collect()} == {0: ["MIT"], 1: [], 2: []}
    assert licences.find_licences(documents).filter("doc_id = 15").first().licences == ["Apache-2.0", "MIT"]
    for name, rule in licences.RULES:
        assert any(re.search(licences._HINT, licences.SENTENCES[s]) for s in rule), name


BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""


#: Notices as their publishers give them.
NOTICES = {
    "BSD-2-Clause": BSD,
    "BSD-3-Clause": BSD + """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
""",
    "LGPL-2.1-or-later": """    This library is free software; you can redistribute it and/or
    modify it under the terms of the GNU Lesser General Public
    License as published by the Free Software Foundation; either
    version 2.1 of the License, or (at your option) any later version.

    This library is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the GNU
    Lesser General Public License for more details.""",
    "AGPL-3.0-or-later": """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU Affero General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU Affero General Public License for more details.""",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0\nInternational License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons\nAttribution-ShareAlike 4.0 International License.",
    "GPL-2.0-only": "// SPDX-License-Identifier: GPL-2.0-only",
    "ISC": "SPDX-License-Identifier: ISC",
    "GPL-2.0-or-later": """    This program is free software; you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation; either version 2 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU General Public License for more details.""",
    "GPL-3.0-or-later": """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU General Public License for more details.""",
    "Apache-2.0": """   Licensed under the Apache License, Version 2.0 (the "License");
   you may not use this file except in compliance with the License.
   You may obtain a copy of the License at

       http://www.apache.org/licenses/LICENSE-2.0""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.""",
}


def test_published_notices_wrapped_and_on_one_line(spark):
    rows = [(name, form) for name, notice in NOTICES.items() for form in (notice, " ".join(notice.split()))]
    frame = spark.createDataFrame(rows, "name string, text string")
    got = licences.find_licences(frame).collect()
    assert [(r.name, r.licences) for r in got] == [(name, [name]) for name, _ in rows]


def test_mix_meets_its_shares(stored, documents):
    tokens_, groups = np.array([5.0, 1, 2, 8]), [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    weight = mixing.rake(tokens_, groups, [np.array([0.5, 0.5]), np.array([0.3, 0.7])])
    assert np.allclose(np.bincount(groups[0], weight), 0.5) and np.allclose(np.bincount(groups[1], weight), [0.3, 0.7])
    chance = mixing.chances(tokens_, weight, 0.5)
    assert chance.max() <= 1 and (chance * tokens_).sum() == pytest.approx(8)
    got = mixing.mix(documents).collect()
    assert len(got) == documents.count() and not any(r.sampled for r in got if not r.n_words)
    mixed = mixing.mix(stored, shares={"lang": {"en": 1.0}}).filter("sampled")
    assert {r.lang for r in mixed.collect()} == {"en"}


def test_topics_are_found_among_many_copies(spark):
    texts = ", ".join(f"'{chr(97 + k) * 3} {chr(97 + k) * 5}'" for k in range(8))
    frame = spark.range(80_000).selectExpr("id doc_id", f"array({texts})[id % 8] text", "'a' source", "'en' lang")
    assert mixing.mix(frame).select("topic").distinct().count() == 8
