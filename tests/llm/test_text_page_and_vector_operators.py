"""Text, page and vector operators against brute force, exact round trips and held-out labels, odd rows included."""

from __future__ import annotations

import random
import re
import string
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from mobilake.llm import attention, buckets, lines, neighbours, packing, pages, personal, pieces, resampling, scoring, simhash, vectors
from mobilake.llm.batches import split_words, tokenizer_file

WORDS = "the of and river stone market quiet seldom bridge lantern orchard copper winter harbour thin velvet".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


PASSAGE = prose(1, 60)
ODD_TEXTS = [
    None, "", " ", "\n\n", "one", "Two Words", "a  b\t c d ▁ e", "ÉTÉ été é İ ß", "\x00 ﬁ 東京 🙂", PASSAGE, PASSAGE,
    prose(2, 20) + "\n" + PASSAGE + "\n" + prose(3, 20), prose(4, 6000), "y" * 30_000, "<|endoftext|> it's 12.50",
    "x<|ENDOFTEXT|> DON'T|stop, a<\u0338 <|startoftext|>,b e.g.'s'sab",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts with a clashing extra column."""
    rows = [(i, t, f"x{i}") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, length string")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_words_of_a_slice():
    texts = pa.array(ODD_TEXTS * 3).slice(4, 30)
    plain = [(t or "").encode() for t in texts.to_pylist()]
    assert split_words(texts).to_pylist() == [t.split() for t in plain]
    assert split_words(texts, lower=True).to_pylist() == [t.lower().split() for t in plain]


def test_pieces_equal_the_library(docs, empty):
    model = tokenizer_file("piece_bpe_32k.model")
    sp = sentencepiece.SentencePieceProcessor(model_file=model)
    for row in pieces.encode_and_decode(docs, model).collect():
        ids = sp.encode(ODD_TEXTS[row["doc_id"]] or "")
        assert row["token_ids"] == ids and row["decoded"] == sp.decode(ids)
    assert pieces.encode_and_decode(empty, model).count() == 0


def test_packing_is_gapless_and_holds_the_exact_ids(docs, empty):
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    packed = packing.pack_best_fit(packing.token_pieces(docs, path, capacity=128), capacity=128).toPandas()
    for doc, own in packed.sort_values("piece").groupby("doc_id"):
        want = tokenizer.encode(ODD_TEXTS[doc] or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(b"".join(own["ids"]), "<u4").tolist() == want
        assert (own["length"][:-1] == 128).all() and own["start"].tolist() == list(range(0, len(want), 128))
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == (own["length"].cumsum() - own["length"]).tolist() and own["length"].sum() <= 128
    assert packed["sequence_id"].nunique() <= -(-packed["length"].sum() // 128) + 1
    assert packing.pack_best_fit(packing.token_pieces(empty, path)).count() == 0


def components(linked: np.ndarray, ids: list) -> list:
    label = list(ids)
    while True:
        new = [min(label[j] for j in range(len(ids)) if j == i or linked[i, j]) for i in range(len(ids))]
        if new == label:
            return label
        label = new


def test_simhash_groups_equal_brute_force(spark, docs, empty):
    rng = random.Random(5)
    base = prose(7, 300).split()
    near = [" ".join(w if rng.random() > 0.01 else "changed" for w in base) for _ in range(40)]
    texts = [*ODD_TEXTS, *near, *near[:5]]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    marks = simhash.fingerprint_texts([t or "" for t in texts])
    want = components(np.bitwise_count(marks[:, None] ^ marks[None, :]) <= 3, list(range(len(texts))))
    got = {r["doc_id"]: r for r in simhash.near_duplicate_groups(df).collect()}
    assert [got[i]["component_id"] for i in range(len(texts))] == want
    assert len(set(want)) < len(texts) - 20 and simhash.near_duplicate_groups(empty).count() == 0
    assert simhash.drop_near_duplicates(df).count() == len(set(want))


def test_large_buckets_of_fingerprints_keep_every_link_in_parts_of_bounded_size(spark):
    rng = random.Random(6)
    # chains of different marks, each one bit from the last, that share half of their bits
    marks = {0xABCDEF0123456789}
    while len(marks) < 300:
        marks.add(rng.choice(sorted(marks)[:50]) ^ 1 << rng.randrange(32) ^ 1 << rng.randrange(32))
    marks = np.array(sorted(marks), np.uint64)
    df = spark.createDataFrame([(int(m),) for m in marks.view(np.int64)], "fingerprint long")
    want = components(np.bitwise_count(marks[:, None] ^ marks[None, :]) <= 3, list(range(len(marks))))
    place = {int(m): i for i, m in enumerate(marks.view(np.int64))}
    for rows in (1 << 16, 20):
        linked = np.eye(len(marks), dtype=bool)
        for a, b in simhash.link_fingerprints(df, bucket_rows=rows).collect():
            linked[place[a], place[b]] = linked[place[b], place[a]] = True
        assert components(linked, list(range(len(marks)))) == want
    one = spark.range(5000).select(F.lit(7).alias("key"), "id")
    sizes = [r["count"] for r in buckets.deal_buckets(one, "id", 500).groupBy("part").count().collect()]
    assert len(sizes) == 55 and max(sizes) < 1300
    assert buckets.deal_buckets(one.withColumn("key", F.col("id")), "id", 500).count() == 0


def test_line_runs_equal_brute_force(spark, empty):
    rng = random.Random(9)
    pool = [" ".join(rng.choice(WORDS) for _ in range(rng.choice([1, 3, 6]))) for _ in range(12)]
    block = [rng.choice(pool) for _ in range(30)]
    texts = ["\n".join([rng.choice(pool) for _ in range(9)] + block[(a := rng.randrange(15)) : a + rng.randrange(4, 15)] + [""]) for _ in range(25)]
    # texts that repeat themselves
    texts += ["\n".join(["same five words once more"] * 40), "\n".join(["first line of the two", "second line of the two"] * 15), "\n".join([*block[:9], *block[:9], *block[3:9]])]
    seen, want = {}, []
    for doc, text in enumerate(texts):
        all_lines = text.split("\n")
        at = [i for i, x in enumerate(all_lines) if x.split()]
        gone = set()
        for i in range(len(at)):
            for j in range(i, len(at)):
                run = tuple(all_lines[k] for k in at[i : j + 1])
                if sum(len(x.split()) for x in run) >= 20:
                    first = seen.setdefault(run, (doc, at[i], at[j]))
                    # a copy that overlaps the first one takes nothing away
                    if first[0] != doc or at[i] > first[2]:
                        gone.update(range(at[i], at[j] + 1))
        want.append("\n".join(x for i, x in enumerate(all_lines) if i not in gone))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = dict(lines.drop_repeated_runs(df, min_words=20).collect())
    assert [got[i] for i in range(len(texts))] == want and want != texts
    assert all(len(got[i].split()) >= 20 for i in (25, 26)) and len(got[25].split()) < 50
    assert lines.drop_repeated_runs(empty).count() == 0


def test_repeated_passages_go_and_odd_texts_stay(docs):
    got = {r["doc_id"]: r["text"] for r in lines.drop_repeated_runs(docs).collect()}
    assert got[9] == PASSAGE and got[10] == "" and PASSAGE not in got[11]
    assert all(got[i] == t for i, t in enumerate(ODD_TEXTS) if i not in (10, 11))


def test_quality_selection_separates_held_out_labels(spark, empty):
    texts = [prose(i, 80) if i % 4 else "$$$ ".join(prose(i, 60).upper().split()) for i in range(200)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None, ""])], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(100)], "doc_id long, quality int")
    kept = {r["doc_id"]: r["kept"] for r in resampling.resample_by_quality(df, labels).collect()}
    assert sum(kept[i] == (i % 4 > 0) for i in range(100, 200)) >= 98 and len(kept) == 202
    # few labels teach, but all of them set the number to keep; repeated ones change nothing
    few = resampling.resample_by_quality(df, labels.union(labels), max_labelled=30).where("kept").count()
    assert abs(few - 150) <= 10
    drawn = resampling.resample_by_quality(df, labels, keep=17)
    assert drawn.where("kept").count() == 17
    assert resampling.resample_by_quality(empty, labels).count() == 0
    assert resampling.resample_by_quality(df, labels.where("false")).where("not kept").count() == 0


def test_every_good_document_teaches_quality(spark):
    df = spark.range(25_000).selectExpr("id AS doc_id", "concat('word', id % 97, ' other', id % 89) AS text")
    labels = df.selectExpr("doc_id", "cast(doc_id % 89 > 40 AS int) AS quality")
    weights = [{r["doc_id"]: r["log_weight"] for r in resampling.resample_by_quality(df, labels, **bound).collect()} for bound in ({}, {"max_labelled": 25_000})]
    assert weights[0] == weights[1]


def test_personal_data_spans(spark, docs, empty):
    # addresses and numbers are made up for the test
    text = "🙂 a.b@mail.example.com, 300.1.1.1 10.0.0.255, 4111 1111 1111 1111, 4111111111111112, +1 (555) 010-0199"
    df = spark.createDataFrame([(1, text), (2, None), (3, "1." * 20_000)], "doc_id long, text string")
    found = {r["id"]: [(text[s["start"] : s["end"]], personal.KINDS[s["place"]]) for s in r["spans"] if s["rule"]] for r in personal.find_personal_data(df).collect()}
    assert found[1] == [("a.b@mail.example.com", "email"), ("10.0.0.255", "ip"), ("4111 1111 1111 1111", "card"), ("+1 (555) 010-0199", "phone")]
    assert found[2] == []
    clean = {r["doc_id"]: r["text"] for r in personal.redact(df).collect()}
    assert "[EMAIL]" in clean[1] and "mail.example" not in clean[1] and clean[2] is None
    assert personal.find_personal_data(empty).count() == 0


def test_personal_data_equals_brute_force_and_reads_long_runs_once(spark):
    # made-up text of characters that addresses and numbers consist of
    rng = random.Random(8)
    texts = ["".join(rng.choices(["a", "b.", "@", "1", "25", ".", "_", "-", " ", "+4", "(", ")", "4111111111111111"], k=rng.randint(1, 60))) for _ in range(3000)]
    texts += ["x" * 1_000_000 + " jo@example.com " + "7" * 1_000_000 + " " + "a." * 500_000]
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(?:\.[0-9]+){3}", "card": r"[0-9](?:[ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}

    def right(kind: str, found: str) -> bool:
        digits = [int(c) for c in found if c in "0123456789"]
        luhn = sum(d if k % 2 == 0 else (2 * d) // 10 + (2 * d) % 10 for k, d in enumerate(reversed(digits)))
        return {"email": True, "ip": kind != "ip" or max(map(int, found.split("."))) <= 255, "card": 12 <= len(digits) <= 19 and luhn % 10 == 0,
                "phone": 9 <= len(digits) <= 15}[kind]

    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    for r in personal.find_personal_data(df).collect():
        got = [(s["start"], s["place"], s["end"]) for s in r["spans"] if s["rule"]]
        if r["id"] == len(texts) - 1:
            assert got == [(1_000_001, 0, 1_000_015)]
            continue
        want = [(m.start(), k, m.end()) for k, (kind, p) in enumerate(patterns.items()) for m in re.finditer(p, texts[r["id"]]) if right(kind, m[0])]
        assert got == sorted(want), texts[r["id"]]


def test_personal_data_in_wider_forms(spark):
    # addresses and numbers are made up for the test
    exact = [f"write to user{i}@mail{i % 7}.example.com or call +1 ({200 + i}) 555-{1000 + i}, since 2021-03-{10 + i % 20} for 1.{100 + i}.00" for i in range(300)]
    wide = ["ask jo.doe (at) host (dot) com. Then wait", "my number is (743) 555-3824, thanks", "on 2022-11-05 we paid 2.450.00 for 11.12.10", "follow @some.body now"]
    df = spark.createDataFrame(list(enumerate(exact + wide)), "doc_id long, text string")
    clean = [r["text"] for r in personal.redact(df).orderBy("doc_id").collect()]
    assert clean[300:] == ["ask [EMAIL]. Then wait", "my number is [PHONE], thanks", *wide[2:]]
    # examples of common kinds weigh less, but all of them teach
    light = [r["text"] for r in personal.redact(df, full_weight=12).orderBy("doc_id").collect()]
    assert light[300:] == clean[300:]
    assert all("[EMAIL]" in x and "[PHONE], since 2021-03-" in x for x in clean[:300])


def test_near_duplicate_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((20, 16))
    rows = [base[i % 20] + rng.standard_normal(16) * 0.05 * (i % 5) for i in range(200)]
    table = [(i, v.astype(np.float32).tolist(), i % 20 % 3) for i, v in enumerate(rows)] + [
        (200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] * 16, 1), (203, [None] * 16, 1), (204, table0 := rows[0].astype(np.float32).tolist(), None), (205, table0, 0)]
    df = spark.createDataFrame(table, "vec_id long, embedding array<float>, label int")
    able = [r for r in table if r[0] < 200 or r[0] == 205]
    x = np.array([r[1] for r in able])
    unit, label = x / np.linalg.norm(x, axis=1)[:, None], np.array([r[2] for r in able])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    want = dict(zip([r[0] for r in able], zip(linked.sum(axis=1), components(linked, [r[0] for r in able]))))
    for rows in (1 << 13, 4):  # whole buckets, and buckets dealt to many parts
        got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vectors.near_duplicate_vectors(df, bucket_rows=rows).collect()}
        assert got == {i: want.get(i, (0, i)) for i, _, _ in table}
    clashing = df.select("*", *[F.lit("x").alias(c) for c in ("id", "row", "key", "part", "copies")])
    assert vectors.near_duplicate_vectors(clashing.where("vec_id < 20")).count() == 20
    assert vectors.near_duplicate_vectors(clashing.where("false")).count() == 0


def test_neighbours_reach_recall_and_are_exact_when_small(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((30, 16))
    x = (centres[rng.integers(30, size=3000)] + 0.3 * rng.standard_normal((3000, 16))).astype(np.float32)
    x[:40] = x[0]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    queries = df.where("vec_id % 20 = 0")
    score = x.astype(float)[::20] @ x.astype(float).T
    score[np.arange(150), np.arange(0, 3000, 20)] = -np.inf
    for rows, least in ((4096, 1.0), (256, 0.9)):
        got = neighbours.nearest_neighbours(queries, df, k=10, part_rows=rows).toPandas().sort_values(["query_id", "rank"])
        assert len(got) == 1500
        true = [{int(j) for j in np.lexsort((np.arange(3000), -s.round(9)))[:10]} for s in score]
        hits = [len(true[q // 20] & set(own["vec_id"])) for q, own in got.groupby("query_id")]
        assert sum(hits) >= least * 1500 * 0.999
    assert neighbours.nearest_neighbours(queries, df.where("false")).count() == 0


def test_main_text_without_side_elements(spark):
    page = ("<html><head><title>T</title><script>if (a<b) x('</p>')</script></head><body><nav><a>Menu</a></nav><{0}><h1>Big&amp;  news</h1><p>One<b>two</b> three"
            " four five<p>six seven<br>eight</p><aside>buy now</aside><div class='comments'><p>first!</p></div></{0}><footer>&copy; 2024 all rights of us</footer>")
    rows = [(1, "u", page.format("article")), (2, "u", page.format("div")), (3, "u", None), (4, "u", ""), (5, None, "<p")]
    got = {r["page_id"]: r["text"] for r in pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    want = "Big& news\n\nOnetwo three four five\n\nsix seven eight"
    assert got == {1: want, 2: want, 3: "", 4: "", 5: ""}


@pytest.mark.parametrize("wrapper", ["form", "div class='content with-sidebar'", "div class='layout has-sidebar'"])
@pytest.mark.parametrize("inner", ["article", "div"])
def test_main_text_inside_an_element_named_like_a_side_element(wrapper, inner):
    page = f"<body><{wrapper}><{inner}><p>one two three four five six<p class='notice'>mind this<p>seven eight nine<ul><li class='share'>send it<li>ten eleven</ul><script>{'x = 1; ' * 50}</script></{inner}></{wrapper.split()[0]}></body>"
    assert pages.main_text(page, {}) == "one two three four five six\n\nseven eight nine\n\nten eleven"


@pytest.mark.parametrize("side", ["<section class='comments'>{}</section>", "<footer>{}</footer>", "<div class=sidebar>{}</div>", "<aside>{}</aside>", "<nav>{}</nav>"])
@pytest.mark.parametrize("inner", ["article", "div"])
def test_side_elements_longer_than_the_article_go(side, inner):
    words = " ".join(f"word{i}" for i in range(20))
    others = side.format("".join(f"<p>reader {i} writes {' '.join(['much'] * 20)}</p>" for i in range(9)))
    assert pages.main_text(f"<body><{inner}><p>{words}</p>{others}</{inner}></body>", {}) == words
    assert pages.main_text(f"<body><{inner}><p>{words}</p></{inner}>{others}</body>", {}) == words


@pytest.mark.parametrize("tag", ["<div>", "<p>", "<li>", "<ul><li>", "<span>", "</b>", "<div></p>"])
def test_unclosed_tags_take_linear_time(tag):
    began = time.thread_time()
    assert pages.main_text(f"<p>one two three{tag * 100_000}", {}).startswith("one two three")
    assert time.thread_time() - began < 10


def test_scores_follow_word_counts_and_beat_them(spark, docs, empty):
    texts = [*ODD_TEXTS, *(prose(i, 120) for i in range(150))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    held = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    words = [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), ""] for t in texts]
    counts: dict = {}
    for own, out in zip(words, held):
        for w in own if not out else []:
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    model = tokenizer_file("piece_bpe_32k.model")
    rows = scoring.score_documents(df, model, block_bytes=50_000).collect()
    for r in rows:
        own = words[r["doc_id"]]
        base = sum(np.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
        assert r["base_score"] == pytest.approx(base) and np.isfinite(r["score"]) and r["score"] < 0
    assert len(rows) == len(texts) and scoring.score_documents(empty, model).count() == 0


def test_probabilities_of_texts_sum_to_one_at_most(spark):
    model = tokenizer_file("piece_bpe_32k.model")
    held = [i for i in range(40_000) if zlib.crc32(str(i).encode()) % 7 == 2][:4000]
    single = [a + b + c for a in string.ascii_lowercase for b in string.ascii_lowercase for c in "aeiouy"][:4000]
    teaching = next(i for i in range(100) if zlib.crc32(str(i).encode()) % 7 != 2)
    df = spark.createDataFrame([(teaching, "a few words to learn from"), *zip(held, single)], "doc_id long, text string")
    scores = [r["score"] for r in scoring.score_documents(df, model).where("held_out").collect()]
    assert len(scores) == 4000 and sum(10**s for s in scores) <= 1


def test_scoring_many_texts_at_once_equals_one_window_at_a_time():
    rng = np.random.default_rng(3)
    vocabulary = attention.Vocabulary.build(rng.integers(0, 50, 3000).astype(float), rng.random(3000) < 0.5)
    after = np.log(rng.dirichlet(np.ones(vocabulary.classes), attention.SLOTS + 2)).astype(np.float32)
    w = {k: v + rng.standard_normal(v.shape).astype(np.float32) * 0.2 for k, v in attention.initial(1, vocabulary.classes).items()}
    lengths = np.array([1, 5, 16, 17, 70, 33])
    pieces = rng.integers(0, 3000, lengths.sum())
    got, _ = attention.Scorer(w, after, vocabulary).score(pieces, lengths)
    want, width = [], vocabulary.classes // attention.PARTS
    for text in np.split(pieces, np.cumsum(lengths)[:-1]):
        slots = [attention.START, *vocabulary.slot[text[:-1]]]
        for i, piece in enumerate(text):
            seen = slots[max(0, i // attention.HALF - 1) * attention.HALF : i + 1]
            e = w["embed"][seen].astype(float)
            odds = (e[-1] @ w["query"]) @ (e @ w["key"]).T / attention.WIDTH**0.5 + w["near"][np.arange(len(seen))[::-1]]
            context = np.exp(odds) @ (e @ w["value"]) / np.exp(odds).sum()
            usual = np.exp(after[seen[-1]].astype(float)).reshape(attention.PARTS, width)
            part = np.exp(context @ w["part"]) * usual.sum(axis=1)
            inside = np.exp(context @ w["out"]).reshape(attention.PARTS, width) * usual
            group = vocabulary.group[piece]
            chance = part[group // width] / part.sum() * inside.ravel()[group] / inside[group // width].sum()
            want.append(np.log(chance) + vocabulary.within[piece])
    assert got == pytest.approx(want, abs=1e-3)


def test_attention_learns_what_single_pieces_cannot_tell():
    # each text repeats one of two marks, and the same piece comes between them
    rng = np.random.default_rng(5)
    texts = [np.array([mark, 9] * 16) for mark in rng.integers(0, 2, 600)]
    vocabulary = attention.Vocabulary.build(np.bincount(np.concatenate(texts), minlength=300).astype(float), np.arange(300) % 2 == 0)
    inputs, targets = attention.windows(np.concatenate(texts), np.array([32] * 600), vocabulary)
    pairs = np.zeros((attention.SLOTS + 2, vocabulary.classes))
    np.add.at(pairs, (inputs.ravel(), targets.ravel()), 1)
    after = np.log((pairs + 1e-3) / (pairs + 1e-3).sum(axis=1, keepdims=True)).astype(np.float32)
    start = attention.initial(1, vocabulary.classes)
    learned, n = attention.train(start, after, [(inputs, targets)] * 8)
    flat = {k: np.zeros_like(v) for k, v in start.items()}
    with_context, without = (attention.Scorer(w, after, vocabulary).score(np.concatenate(texts[:50]), np.array([32] * 50))[0].sum() for w in (learned, flat))
    assert n == 8 * 600 and with_context > 0.6 * without


def test_scores_learn_from_short_texts_and_from_all_of_a_long_one(spark):
    model, order = tokenizer_file("piece_bpe_32k.model"), "the of and river stone market quiet".split()
    short = [(i, " ".join(order)) for i in range(150)]
    # the order shows only in a small part of the long text, wherever a single window of it may lie
    long = [(0, " ".join(["winter"] * 20_000 + order * 300 + ["harbour"] * 20_000)), *((i, " ".join(order * 3)) for i in range(1, 60) if zlib.crc32(str(i).encode()) % 7 == 2)]
    for rows in (short, long):
        found = scoring.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), model).where("held_out").collect()
        assert found and all(r["score"] > 0.75 * r["base_score"] for r in found)


def test_pipeline_stages_with_repeated_rows_and_shared_ids(spark, tmp_path):
    # the address is made up for the test
    mail = prose(21, 45) + " write to a.b@mail.example.com"
    good, bad = [prose(100 + i, 40) for i in range(40)], ["$$$ ".join(prose(200 + i, 40).upper().split()) for i in range(40)]
    spark.createDataFrame([(i, int(i < 40)) for i in range(80)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    first = spark.createDataFrame([*enumerate(good + bad), (90, prose(300, 40)), (90, "$$$ ".join(prose(301, 40).upper().split()))], "doc_id long, text string")
    left = corpus_pipeline.select_quality(spark, first, str(tmp_path)).where("doc_id = 90").collect()
    assert [r["text"] for r in left] == [prose(300, 40)]
    rows = [(1, mail)] * 3 + [(2, prose(22, 45)), (3, prose(22, 45)), (3, prose(23, 45))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert corpus_pipeline.drop_repeated_lines(spark, df, "").count() == 6
    clean = corpus_pipeline.redact_personal_data(spark, df, "").collect()
    assert len(clean) == 6 and sum("[EMAIL]" in r["text"] for r in clean) == 3
    once = corpus_pipeline.drop_near_duplicates(spark, df, "").collect()
    assert sorted(map(tuple, once)) == sorted([(1, mail), (2, prose(22, 45)), (3, prose(23, 45))])


def test_pipeline_stages_keep_the_columns(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
        if name != "packing":
            assert docs.columns == columns and before * 0.7 <= docs.count() <= before
    assert {"sequence_id", "offset", "doc_id"} <= set(docs.columns)
