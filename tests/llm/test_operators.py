"""Training-data operators against brute force, round trips and planted cases on small rows."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import time
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.llm import (
    archives,
    decontamination,
    language,
    line_dedup,
    near_vectors,
    packing,
    quality,
    sharding,
    shingles,
    similarity_join,
    token_store,
)
from revlens.llm.components import connected_components
from revlens.llm.key_filter import likely_among
from revlens.llm.tokenizing import PieceEncoder

TEXT = "doc_id long, text string, shard int, ids string"


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def words(seed: int, n: int) -> list[str]:
    """Invented words, made up for the test."""
    made = random.Random(seed)
    return ["".join(made.choices("abcdefghijklmnop", k=made.randint(2, 9))) for _ in range(n)]


def prose(seed: int, n: int) -> str:
    return " ".join(words(seed, n))


ODD = [
    None, "", " ", "\n", "a", "  two  blanks ", "tab\there \n x", "é ́x Σας ΣΑΣ.", "日本 語。 x",
    "<|endoftext|> a <|endoftext|>", "it's 's a. b, c., ." + "z" * 300, "\x1c a \x1cb", "A. B! 12 3.5",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, repeated rows, a null id, a very long text; the last columns clash by name."""
    texts = [*ODD, prose(1, 5000), *(prose(i, 40) for i in range(2, 30)), prose(2, 40)]
    rows = [(i, t, 7, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], rows[14], (None, "no id", 7, "x")], TEXT).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], TEXT)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_whole_texts(name):
    encoder = PieceEncoder(tokenizer(name), max_pieces=50)
    texts = [t or "" for t in ODD] + [prose(3, 400), prose(4, 9)]
    expected = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    for _ in range(2):
        found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts, block_chars=500)]
        assert found == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_accented_words_and_signs_encode_like_whole_texts(name):
    encoder = PieceEncoder(tokenizer(name))
    # Made-up words with accents, signs and marks that combine with letters.
    texts = ["x é,b É! Straße. x@y a;b= Àé?? µ, ÿ@ don't a', b|", "x é  é, é\u0301 é, e \u0301x É\u0301 ÇA&&& ça%%%"]
    expected = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_a_word_reaches_the_model_once_whatever_signs_follow(name):
    encoder, seen = PieceEncoder(tokenizer(name)), []
    model = encoder.model
    encoder.model = SimpleNamespace(tokenize=lambda word: seen.append(word) or model.tokenize(word))
    assert len(list(encoder.encode(["x abc, abc. abc", "y abc; abc"]))) == 2
    assert sum(word.endswith("abc") for word in seen) == 1


def test_known_words_cost_little_however_many_are_known():
    encoder = PieceEncoder(tokenizer("byte_bpe_50k.json"))
    began = time.process_time()
    list(encoder.encode([" ".join(f"w{i}" for i in range(100_000))]))
    learned = time.process_time()
    list(encoder.encode(["a w1 w2"] * 2000, block_chars=1))
    assert time.process_time() - learned < learned - began


def test_codes_give_any_token_back():
    ids = np.array([0, 255, 256, 65535, 65536, 2**32 - 1] * 700 + list(range(3000)), np.uint32)
    codes = token_store.pack_codes(ids)
    assert len(codes[0]) == 4
    where = np.random.default_rng(1).permutation(len(ids))
    assert (token_store.tokens_at(*codes, where) == ids[where]).all()


def test_token_store_round_trip(spark, docs, no_docs, tmp_path):
    name = tokenizer("byte_bpe_50k.json")
    token_store.write_token_store(docs, f"{tmp_path}/t", name, end_id=2, segment_tokens=700)
    found = token_store.read_documents(spark, f"{tmp_path}/t").toPandas().sort_values("start")
    encode = PieceEncoder(name).tokenizer.encode
    expected = Counter(
        (r.doc_id, tuple([*encode(r.text or "", add_special_tokens=False).ids, 2])) for r in docs.collect()
    )
    ids = [tuple(np.frombuffer(b, "<u4").tolist()) for b in found["ids"]]
    assert Counter(zip(found["doc_id"].astype(object).where(found["doc_id"].notna(), None), ids)) == expected
    assert found["doc_id"].dropna().is_monotonic_increasing
    assert found["start"].tolist() == np.cumsum([0, *map(len, ids[:-1])]).tolist()

    everything = [token for document in ids for token in document]
    wanted = spark.createDataFrame([(i,) for i in (0, 699, 700, len(everything) - 1, len(everything), -1)], "position long")
    looked_up = token_store.read_tokens(spark, f"{tmp_path}/t", wanted).collect()
    assert {r.position: r.token for r in looked_up} == {i: everything[i] for i in (0, 699, 700, len(everything) - 1)}

    token_store.write_token_store(no_docs, f"{tmp_path}/none", name, end_id=2)
    assert token_store.read_documents(spark, f"{tmp_path}/none").count() == 0


def test_best_fit_takes_the_tightest_window():
    made = random.Random(5)
    sizes = [made.randint(1, 64) for _ in range(500)]
    rooms: list[list[int]] = []
    for i in sorted(range(500), key=lambda i: -sizes[i]):
        free = [64 - sum(sizes[j] for j in w) for w in rooms]
        fits = [f for f in free if f >= sizes[i]]
        if fits:
            rooms[free.index(min(fits))].append(i)
        else:
            rooms.append([i])
    packed = packing.best_fit_decreasing(sizes, 64)
    assert sorted(i for w in packed for i in w) == list(range(500))
    assert sorted(sum(sizes[i] for i in w) for w in packed) == sorted(sum(sizes[i] for i in w) for w in rooms)


@pytest.mark.parametrize("buffer_tokens", [300, 4_000_000])
def test_packing_keeps_every_token(docs, no_docs, buffer_tokens):
    name = tokenizer("word_bpe_49k.json")
    pieces = packing.pack_documents(docs, name, end_id=1, window=128, buffer_tokens=buffer_tokens).toPandas()
    whole = Counter(int(n) for n in pieces[pieces["start"] == 0]["doc_tokens"])
    encode = PieceEncoder(name).tokenizer.encode
    assert whole == Counter(len(encode(r.text or "", add_special_tokens=False).ids) + 1 for r in docs.collect())
    assert pieces["length"].sum() == sum(n * k for n, k in whole.items())
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == (sequence["length"].cumsum() - sequence["length"]).tolist()
        assert sequence["length"].sum() <= 128
    assert packing.pack_documents(no_docs, name, end_id=1).count() == 0


def test_new_shard_takes_rows_only_into_itself(spark, docs, no_docs):
    tree = sharding.even_tree(24)
    keys = spark.range(20_000).withColumnRenamed("id", "doc_id")
    grown = sharding.shard_of(F.col("doc_id"), sharding.with_new_shard(tree, weight=2.0))
    placed = sharding.place_on_shards(keys, tree).withColumn("grown", grown).toPandas()
    moved = placed[placed["shard"] != placed["grown"]]
    assert set(moved["grown"]) == {24}
    assert 0.8 * 20_000 * 2 / 26 < len(moved) < 1.2 * 20_000 * 2 / 26
    assert placed.groupby("shard").size().between(700, 970).all()
    odd = sharding.place_on_shards(docs, tree).toPandas()
    assert len(odd) == docs.count() and "shard" in odd and odd["shard"].between(0, 23).all()
    for frame in (placed, odd):
        for _, shard in frame.groupby("shard"):
            assert sorted(shard["slot"]) == list(range(len(shard)))
    assert sharding.place_on_shards(no_docs, tree).count() == 0


def test_weight_changes_move_rows_only_into_heavier_subtrees(spark):
    tree = sharding.even_tree(24)
    heavier = [s if s.shard != 5 else sharding.Shard(5, s.region, s.rack, 3.0) for s in tree]
    keys = spark.range(5000)
    moved = keys.select(sharding.shard_of(F.col("id"), tree).alias("a"), sharding.shard_of(F.col("id"), heavier).alias("b"))
    racks = {s.shard: s.rack for s in tree}
    regions = {s.shard: s.region for s in tree}
    for a, b in moved.where("a <> b").distinct().collect():
        assert racks[b] == racks[5] or regions[a] != regions[b] == regions[5]


def test_components_by_union_find(spark, tmp_path):
    made = random.Random(3)
    links = [(made.randrange(300), made.randrange(300)) for _ in range(170)]
    links += [(1000 + i, 1001 + i) for i in range(60)] + [(2000, i) for i in range(2001, 2100)] + [(5, 5)]
    parent = {x: x for link in links for x in link}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    found = connected_components(spark.createDataFrame(links, "a long, b long"), str(tmp_path)).collect()
    alone = {a for a, b in links if a == b} - {x for a, b in links if a != b for x in (a, b)}
    assert {r.node: r.component for r in found} == {x: root(x) for x in parent if x not in alone}
    assert connected_components(spark.createDataFrame([], "a long, b long"), f"{tmp_path}/none").count() == 0


def test_shingles_tell_words_apart():
    same = shingles.shingle_set("The  quick\tbrown FOX", 3)
    assert (same == shingles.shingle_set("the quick\nbrown fox", 3)).all() and len(same) == 2
    assert len(shingles.shingle_set("a a a a a", 3)) == 1
    assert len(shingles.shingle_set("one two", 3)) == 1
    assert not len(shingles.shingle_set(" \n", 3)) and not len(shingles.shingle_set(None, 3))
    assert len(np.unique(shingles.word_hashes(" ".join(f"w{i}" for i in range(50_000))))) == 50_000


@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_share_a_slice(percent):
    made = np.random.default_rng(4)
    for _ in range(1500):
        both, extra = int(made.integers(1, 120)), 0
        while 100 * both >= percent * (both + extra + 1):
            extra += 1
        tokens = shingles.mixed(made.integers(0, 2**62, both + extra).astype(np.uint64))
        split = int(made.integers(0, extra + 1))
        one, two = tokens[: both + split], np.concatenate([tokens[:both], tokens[both + split :]])
        keys = [similarity_join.slice_keys(np.unique(t), percent) for t in (one, two)]
        assert np.intersect1d(*keys).size


@pytest.mark.parametrize("count, percent", [(3, 90), (5, 80)])
def test_similar_documents_by_brute_force(spark, docs, no_docs, count, percent):
    made, base = random.Random(8), words(50, 120)
    near = []
    for i in range(600):  # a crowd of near copies, more than a group of the matrix holds
        copy = list(base)
        for _ in range(made.randint(1, 7)):
            copy[made.randrange(len(copy))] = f"edit{made.randrange(50)}"
        near.append((1000 + i, " ".join(copy)))
    # Each id once: linking is by id.
    rows = [(r.doc_id, r.text) for r in docs.dropDuplicates(["doc_id"]).collect() if r.doc_id is not None] + near
    sets = {}
    for i, text in rows:
        found = "".join(c.lower() if c.isascii() else c for c in text or "")
        for blank in "\t\n\x0b\x0c\r":
            found = found.replace(blank, " ")
        found = [w for w in found.split(" ") if w]
        runs = [tuple(found[j : j + count]) for j in range(len(found) - count + 1)] or [tuple(found)] * bool(found)
        sets[i] = set(runs)
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()} if low != high else component
    source = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    found = similarity_join.similar_documents(source, words=count, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), component[i]) for i, s in sets.items()}
    assert len(found) == len(rows)
    if percent == 80:
        assert similarity_join.similar_documents(no_docs).count() == 0


@pytest.mark.parametrize("keep_first", [False, True])
def test_repeated_lines_by_brute_force(spark, no_docs, keep_first):
    made = random.Random(2)
    texts = [None, "", "\n\n", " \x0b", *("\n".join(made.choices(["Foo", " foo\t", "b", "é", "É", "q w", ""], k=5)) for _ in range(9))]
    rows = [(i, t, "x") for i, t in enumerate([*texts, "only here"])]
    source = spark.createDataFrame([*rows, rows[4]], "doc_id long, text string, n_lines string").repartition(3)
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))
    seen = defaultdict(list)
    for i, t, _ in [*rows, rows[4]]:
        for k in {key(x) for x in (t or "").split("\n")} - {""}:
            seen[k].append(i)
    expected = []
    for i, t, _ in [*rows, rows[4]]:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(seen[key(x)]) < 4 or keep_first and min(seen[key(x)]) == i]
        expected.append((i, None if t is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    found = line_dedup.drop_repeated_lines(source, min_documents=4, keep_first=keep_first, filter_bits=1 << 20)
    order = lambda r: (r[0], str(r[1]))
    assert sorted(map(tuple, found.select("doc_id", "text", "n_lines", "n_dropped").collect()), key=order) == sorted(expected, key=order)
    assert line_dedup.drop_repeated_lines(no_docs, filter_bits=1 << 20).count() == 0


def test_languages_are_told_apart(spark, no_docs):
    made = random.Random(6)
    sounds = {"aa": ["sha", "tion", "the", "ing"], "bb": ["ción", "que", "ñez", "los"], "cc": ["sch", "ung", "ei", "über"]}
    text = lambda lang, n: " ".join("".join(made.choices(sounds[lang], k=2)) for _ in range(n))
    rows = [(text(lang, 30), lang) for lang in sounds for _ in range(30)] + [(None, "aa"), ("12 34", "bb"), ("x", None)]
    model = language.fit_centroids(spark.createDataFrame(rows, "text string, lang string"), clusters=2)
    asked = [(text(lang, 20), lang, "x") for lang in sounds for _ in range(20)]
    asked += [(None, "und", "x"), ("", "und", "x"), ("12 %", "und", "x")]
    found = language.predict_language(spark.createDataFrame(asked, "text string, lang string, score string"), model).toPandas()
    assert (found["lang"] == found["lang_pred"]).all() and found["score"].between(0, 1).all()
    foreign = spark.createDataFrame([("zzyx wvvw kkjq " * 9,)], "text string")
    assert not language.predict_language(foreign, model).first()["within_reach"]
    assert language.predict_language(no_docs, model).count() == 0
    untaught = language.fit_centroids(no_docs.withColumn("lang", F.lit("aa")))
    assert language.predict_language(foreign, untaught).first()["lang_pred"] == language.UNKNOWN


def arc(version: int, records: list[tuple[str, str, bytes]]) -> bytes:
    """An ARC file made up for the test."""
    fields = "URL IP-address Archive-date Content-type "
    extra = "200 - - 0 t.arc " if version == 2 else ""
    fields += "Result-code Checksum Location Offset Filename Archive-length" if version == 2 else "Archive-length"
    about = f"{version} 0 Test\n{fields}\n".encode()
    out = f"filedesc://t.arc 0.0.0.0 20010203040506 text/plain {extra}{len(about)}\n".encode() + about
    for url, mime, content in records:
        out += f"\n{url} 192.0.2.1 20010203040506 {mime} {extra}{len(content)}\n".encode() + content
    return out


def test_arc_becomes_warc(spark, tmp_path):
    http = lambda n, body: f"HTTP/1.0 200 OK\r\nX-Rank: {n}\r\n\r\n".encode() + body
    same = b"WARC/1.1\r\n\r\n\x00\xff" * 100
    (tmp_path / "arc").mkdir()
    first = [("http://a.test/x y", "text/html", http(1, same)), ("http://a.test/2", "text/html", http(9, same)), ("dns:a.test", "text/dns", b"a")]
    second = [("http://b.test/", "text/html", http(3, same)), ("http://b.test/e", "text/html", http(4, b"")), ("http://b.test/f", "text/html", http(5, b""))]
    (tmp_path / "arc/1.arc").write_bytes(arc(1, first))
    (tmp_path / "arc/2.arc.gz").write_bytes(gzip.compress(arc(2, second)))
    (tmp_path / "arc/3.arc").write_bytes(arc(1, []))
    archives.convert_arc(spark, f"{tmp_path}/arc", f"{tmp_path}/warc", str(tmp_path), 1000, prefer="X-Rank")
    found = {r.url: r for r in archives.read_warc(spark, f"{tmp_path}/warc").collect()}
    assert set(found) == {url for url, _, _ in first + second}
    response = found["http://a.test/2"]
    assert response.record_type == "response" and bytes(response.payload) == same and response.date == "2001-02-03T04:05:06Z"
    for url in ("http://a.test/x y", "http://b.test/"):
        assert (found[url].record_type, found[url].refers_to) == ("revisit", response.record_id)
        assert found[url].digest == response.digest == hashlib.sha1(same).hexdigest()
    assert found["dns:a.test"].record_type == "resource" and bytes(found["dns:a.test"].payload) == b"a"
    assert {found[f"http://b.test/{x}"].record_type for x in "ef"} == {"response"}


def test_benchmark_questions_are_found_with_other_values(spark, no_docs):
    question = "if a train leaves Paris at 80 km per hour and another leaves Rome at 95 km per hour when do Paris and Rome see them meet"
    asked = question.replace("Paris", "Oslo").replace("Rome", "Bern").replace("80", "61").replace("95", "7.5")
    mixed_up = asked.replace("Bern see", "Oslo see")
    fill = prose(60, 50)
    texts = {
        1: f"{fill} {question} {fill}", 2: f"{fill} {asked}. {fill}", 3: f"{fill} {mixed_up} {fill}", 4: fill, 5: None, 6: "",
        7: f"{fill} {question.upper().lower()} {fill}", 8: " ".join(question.split()[:7]), 9: "Ab Cd Ef Gh Ij Kl Mn Op Qr " * 4,
        10: f"{fill} {question.upper()}".replace(" ", "\n"),
    }
    source = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + [(1, texts[1], "x")], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(10, question), (11, "too short"), (12, None), (13, ""), (14, "So Ab Cd Ef Gh Ij Kl Mn Op")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.find_benchmark_questions(source, benchmark).collect()}
    assert set(found) == {(1, 10), (2, 10), (7, 10), (10, 10)}
    assert found[7, 10].verbatim and found[10, 10].verbatim and found[7, 10].first_word == found[10, 10].first_word == 50
    assert found[1, 10].verbatim and not found[2, 10].verbatim and found[1, 10].first_word == 50
    assert decontamination.find_benchmark_questions(no_docs, benchmark).count() == 0
    assert decontamination.find_benchmark_questions(source, benchmark.limit(0)).count() == 0


def test_a_copy_is_found_beside_others_of_its_template(spark):
    # Questions made up for the test.
    part = "{} buys {} red apples at the market on {} and "
    twice = "now " + part.format("Tom", 3, "Monday") + part.format("Ann", 5, "Friday") + "they share all of them with friends"
    once = "if a farmer sells 12 brown eggs to Paul and 30 white eggs to Mary how many eggs did Paul and Mary get"
    other = once.replace("Paul and Mary", "Mary and Paul").replace("12", "7")
    texts = {1: f"{prose(1, 30)} {twice} {prose(2, 30)}", 2: f"{other} {prose(3, 9)} {once}", 3: f"{prose(4, 30)} {other}",
             4: f"{other} {prose(3, 9)} {once.replace('white', 'fresh white')}"}
    source = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame([(10, twice), (11, once)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.find_benchmark_questions(source, benchmark).collect()}
    assert set(found) == {(1, 10), (2, 11), (4, 11)} and all(r.verbatim for r in found.values())
    assert (found[1, 10].first_word, found[2, 11].first_word) == (30, len(other.split()) + 9)


def test_short_questions_are_found_whole(spark):
    # Questions made up for the test.
    questions = {
        1: "What is 12 + 7?", 2: "Who was the first king of Spain?", 3: "¿Who was the very first king of Spain?",
        4: "3 + 4 + 5 + 6 + 7 + 8 + 9 + 10 is what?",
    }
    other = {1: "What is 12 + 8?", 2: "Who was the first king of?", 3: "Who was a very last king of Spain", 4: "3 + 4 + 5 + 6 + 7 + 8 + 9 + 10 is?"}
    texts = [(i, f"{prose(i, 20)}. {q} {prose(i + 10, 20)}") for i, q in questions.items()]
    texts += [(i + 10, f"{prose(i, 20)}. {q} {prose(i + 10, 20)}") for i, q in other.items()]
    source = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame(list(questions.items()), "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.find_benchmark_questions(source, benchmark).collect()}
    assert set(found) == {(i, i) for i in questions}
    assert all(r.verbatim and r.share == 1 and r.first_word == 20 for r in found.values())
    assert [found[i, i].last_word for i in questions] == [23, 26, 27, 29]


def test_quality_on_held_out_documents(spark, no_docs):
    made = random.Random(9)

    def row(i):  # made-up spam and prose
        good = i % 3 > 0
        text = prose(i, 30) if good else " ".join(w.upper() + "!!" for w in words(i, 30))
        return i, text, made.choice(["site1", "site2", None]) if good else "spam", None, int(good)

    rows = [row(i) for i in range(600)] + [(600, None, None, None, 0), (601, "", None, None, 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, quality_score int")
    labels = table.where("doc_id % 2 = 0").select("doc_id", F.col("quality_score").alias("good"))
    labels = labels.union(spark.createDataFrame([(1, None), (3, 0), (3, 1), (None, 1), (9999, 1)], "doc_id long, good int"))
    model = quality.fit_quality_model(table, labels, rounds=1)
    scored = model.score(table).toPandas().set_index("doc_id")["quality_score"]
    assert len(scored) == 602 and scored.between(0, 1).all()
    assert np.mean([(scored[i] >= 0.5) == (i % 3 > 0) for i in range(1, 600, 2)]) > 0.97
    assert model.score(no_docs.withColumns({"source": F.lit("a"), "lang": F.lit("b")})).count() == 0


def test_near_vectors_by_brute_force(spark):
    made = np.random.default_rng(7)
    rows, centres = [], made.normal(size=(40, 16))
    for i in range(1500):
        near = centres[0 if i % 3 == 0 else i % 40] + made.normal(size=16) * (0.28 if i % 3 == 0 else 0.2)
        rows.append((i, near.tolist(), i % 2, "x"))
    inf, nan = float("inf"), float("nan")
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [inf] + [1.0] * 15, [nan] + [1.0] * 15]
    rows += [(2000 + i, v, 1, "x") for i, v in enumerate(odd)]
    rows += [(3000 + i, rows[3][1], label, "x") for i, label in enumerate([1, 1, None, 0])]
    source = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, n_links string")
    valid = [r for r in rows if r[2] is not None and not 2000 <= r[0] < 3000]
    unit = np.array([r[1] for r in valid])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in valid])
    links = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(links, False)
    ids = np.array([r[0] for r in valid])
    component = ids.copy()
    while (lower := np.minimum(component, np.where(links, component, 10**9).min(axis=1))).tolist() != component.tolist():
        component = lower
    expected = {r[0]: (0, r[0]) for r in rows} | {
        int(i): (int(n), int(c)) for i, n, c in zip(ids, links.sum(axis=1), component, strict=True)
    }
    found = near_vectors.near_duplicate_vectors(source, target_recall=1.0).collect()
    assert len(found) == len(rows)
    wrong = [r for r in found if (r.n_links, r.component_id) != expected[r.vec_id]]
    assert len(wrong) <= len(rows) // 100
    assert near_vectors.near_duplicate_vectors(source.limit(0)).count() == 0


def test_linked_groups_of_near_copies_are_one_class(spark):
    made = np.random.default_rng(3)
    rows = []
    for pair in range(20):
        one, aside = np.linalg.qr(made.normal(size=(64, 2)))[0].T
        for centre in (one, 0.95 * one + (1 - 0.95**2) ** 0.5 * aside):
            rows += [(len(rows) + i, (centre + made.normal(size=64) * 0.006).tolist(), pair) for i in range(12)]
    source = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = near_vectors.near_duplicate_vectors(source).collect()
    assert {(r.vec_id, r.n_links, r.component_id) for r in found} == {(i, 23, i // 24 * 24) for i in range(480)}


def test_missed_pairs_show_beside_a_large_group(spark):
    made = np.random.default_rng(5)
    pairs = np.repeat(made.normal(size=(40, 32)), 2, axis=0)
    rows = [(i, v.tolist(), "x", i) for i, v in enumerate(pairs)] + [(i, [1.0] * 32, "x", 100) for i in range(100, 1100)]
    members = spark.createDataFrame(rows, "vec_id long, vector array<double>, label string, component long")
    assert near_vectors._audited_recall(members, 0.93, 500, 8) == 0
    assert near_vectors._audited_recall(members.where("vec_id >= 100"), 0.93, 500, 8) == 1
    for count in (2_000, 1_000_000, 10_000_000):
        bits, tables = near_vectors._planes(count, 0.93, 0.02)
        assert (1 - (1 - np.arccos(0.93) / np.pi) ** bits) ** tables <= 0.02


def test_pairs_are_found_though_all_buckets_are_crowded(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "CROWD", 40)
    made = np.random.default_rng(11)
    pairs = np.repeat(made.normal(size=(150, 48)), 2, axis=0) + made.normal(size=(300, 48)) * 0.1
    rows = [(i, v.tolist(), "x") for i, v in enumerate(pairs)]
    found = near_vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string"), target_recall=1.0)
    assert {(r.vec_id, r.n_links, r.component_id) for r in found.collect()} == {(i, 1, i // 2 * 2) for i in range(300)}


def test_filter_of_keys_misses_none(spark):
    keys = spark.range(0, 60_000, 3).union(spark.sql("select cast(null as long)"))
    passing = spark.range(60_000).where(likely_among(keys)(F.col("id")))
    assert passing.where("id % 3 = 0").count() == 20_000
    assert passing.count() < 21_000
    assert spark.range(9).where(likely_among(keys.limit(0))(F.col("id"))).count() == 0


def test_quality_without_documents_or_labels(spark):
    docs = spark.createDataFrame([(i, prose(i, 5), "a", "en") for i in range(9)], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(9)], "doc_id long, good int")
    assert quality.fit_quality_model(docs.limit(0), labels).score(docs.limit(0)).count() == 0
    with pytest.raises(ValueError, match="both good and poor"):
        quality.fit_quality_model(docs, labels.where("good = 1"))


@pytest.mark.parametrize("tenths", [0, 2, 5, 6, 7, 9])
def test_linked_sets_share_a_slice_whatever_shingles_are_widespread(tenths):
    made = np.random.default_rng(17 + tenths)
    for n in [5, 60, 140, 200, 260, 400, 900] * 40:
        one = np.unique(shingles.mixed(made.integers(1, 2**62, n).astype(np.uint64)))
        # The other set lacks some of the first and has some of its own, at the threshold.
        lacks = int(made.integers(0, n // 9 + 1))
        new = (len(one) - lacks) * 5 // 4 - len(one)
        other = np.union1d(one[lacks:], shingles.mixed(made.integers(1, 2**62, max(0, new)).astype(np.uint64)))
        if len(np.intersect1d(one, other)) * 100 >= 80 * len(np.union1d(one, other)):
            keys = [similarity_join.slice_keys(s, 80, s % np.uint64(10) < tenths) for s in (one, other)]
            assert len(np.intersect1d(*keys)), (n, lacks)


def test_sketches_of_linked_sets_are_close():
    made = np.random.default_rng(5)
    for n in (1, 3, 40, 700, 9000):
        one = np.unique(made.integers(0, 1 << 63, n, dtype=np.uint64))
        for kept, linked in ((0.9, True), (0.4, False)):
            two = one[: int(np.ceil(kept * len(one)))]
            if len(two) * 100 < 80 * len(one) and linked:
                continue
            sketches = [similarity_join.parity_sketch(t) for t in (one, two)]
            found = similarity_join.may_link(sketches[:1], sketches[1:], np.array([len(one)]), np.array([len(two)]), 80)
            assert found.item() or not linked
            assert not found.item() or linked or n < 40


def test_unlike_documents_with_a_common_half_are_no_cluster(spark, monkeypatch):
    dealt = []
    compare = similarity_join._links_in_clusters

    def compared(hashed, groups, *others):
        dealt.extend(row.doc_id for row in groups.collect())
        return compare(hashed, groups, *others)

    monkeypatch.setattr(similarity_join, "_links_in_clusters", compared)
    # Each text has a half of the one before it; the last two are near copies.
    texts = [f"{prose(i, 200)} {prose(i + 1, 200)}" for i in range(60)]
    rows = [*enumerate(texts), (60, texts[59] + " end")]
    found = similarity_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 5, 80)
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: min(i, 59) for i in range(61)}
    assert sorted(dealt) == [59, 60]


def test_documents_of_a_crowded_slice_meet_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "SLICE_DOCUMENTS", 4)
    base = words(1, 300)
    rows = [(i, " ".join([*base, *words(i + 2, 5)])) for i in range(40)]
    found = similarity_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 5, 80)
    assert {r.component_id for r in found.collect()} == {0}
