"""Token alignment, benchmark contamination and the filter audit against brute-force versions on small made-up rows."""

from __future__ import annotations

import itertools
import os
import random
import re
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mobilake.llm import alignment, contamination, filters


@pytest.fixture(scope="module")
def vocabularies() -> str:
    return os.environ["TOKENIZER_DIR"]


def _byte_of() -> dict[str, int]:
    """The byte that each character of a byte-level token stands for."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def _ends(tokens: list[bytes]) -> list[int]:
    return list(itertools.accumulate(map(len, tokens)))


def _brute_alignment(texts: list, folder: str) -> list[tuple]:
    byte_level = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    byte_level.encode_special_tokens = True
    sp = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    byte_of, found = _byte_of(), []
    for text in texts:
        wanted = (" " + (text or "")).encode()
        a = byte_level.encode(" " + (text or ""), add_special_tokens=False).ids
        b = sp.encode(text or "")
        a_bytes = [bytes(byte_of[c] for c in byte_level.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(sp.id_to_piece(i)[3:5], 16)]) if sp.is_byte(i) else sp.id_to_piece(i).replace("▁", " ").encode() for i in b]
        groups = []
        if text and b"".join(a_bytes) == wanted == b"".join(b_bytes):
            a_ends, b_ends = _ends(a_bytes), _ends(b_bytes)
            last = 0
            for cut in sorted(set(a_ends) & set(b_ends)):
                groups.append(([i for i, e in zip(a, a_ends) if last < e <= cut], [i for i, e in zip(b, b_ends) if last < e <= cut]))
                last = cut
        found.append(groups)
    held = Counter(pair for groups in found for pair in {(x, y) for a, b in groups for x in a for y in b})
    best = {}
    for (x, _), n in held.items():
        best[x] = max(best.get(x, 0), n)
    rows = []
    for groups in found:
        links = [(x, y) for a, b in groups for x in a for y in b]
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        rows.append((
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), written,
            len(links), sum(held[p] == best[p[0]] for p in links), sum(held[p] for p in links)))
    return rows


def test_alignment_equals_brute_force_on_odd_texts(spark, vocabularies):
    # made-up texts: ordinary words mixed with characters that tokenizers treat in unusual ways
    rng = random.Random(5)
    parts = ["the", "Thing", " ", "  ", "\n", "\t", "é", "naïve", "中文", "😀", "123", "a" * 50, "aaab", "=" * 37, "<|endoftext|>", "<0x41>", "'s", ".", ",", " ", "ﬁ", "unhappiness"]
    texts = [None, "", " ", "▁", "a ▁b", "a" * 3000, "the the", "the the", *("".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(300))]
    rows = [(k if k != 7 else 6, t, -1, "x") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block long, row string").repartition(3)
    aligned = alignment.align_tokens(docs, f"{vocabularies}/byte_bpe_50k.tiktoken", f"{vocabularies}/piece_bpe_32k.model")
    out = alignment.count_links(aligned)
    assert set(out.columns) == {"doc_id", "n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum"}
    got = sorted((r.doc_id, r.n_a, r.n_b, r.n_groups, r.groups, r.n_links, r.n_best, r.count_sum) for r in out.collect())
    assert got == sorted((row[0], *found) for row, found in zip(rows, _brute_alignment(texts, vocabularies)))


def test_alignment_of_an_empty_table(spark, vocabularies):
    docs = spark.createDataFrame([], "doc_id long, text string")
    aligned = alignment.align_tokens(docs, f"{vocabularies}/byte_bpe_50k.tiktoken", f"{vocabularies}/piece_bpe_32k.model")
    assert alignment.count_links(aligned).collect() == []


def test_group_ends_are_the_common_offsets():
    rng = random.Random(1)
    for _ in range(2000):
        last = rng.randint(1, 60)
        a, b = (sorted({*rng.sample(range(1, last + 1), rng.randint(0, last)), last}) for _ in range(2))
        a_marks, b_marks = alignment.group_ends(a, b)
        common = set(a) & set(b)
        assert a_marks.tolist() == [x in common for x in a]
        assert b_marks.tolist() == [x in common for x in b]


def _brute_contamination(texts: list, items: list[tuple], window: int) -> list[tuple]:
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    out = []
    for text in texts:
        own, hit, names = words(text), set(), set()
        for item, item_text in items:
            known = words(item_text)
            n = min(window, len(known))
            for at in range(len(known) - n + 1 if n else 0):
                for start in range(len(own) - n + 1):
                    if own[start : start + n] == known[at : at + n]:
                        hit.update(range(start, start + n))
                        names.add(item)
        out.append((len(own), len(hit), sorted(names)))
    return out


@pytest.mark.parametrize("window", [10, 4])
def test_contamination_equals_brute_force(spark, window):
    # made-up words from a small set, so that passages meet by chance and repeat within a text
    rng = random.Random(window)
    pool = ["red", "Blue", "über", "x1", "the", "of"]

    def words(n):
        return rng.choice([" ", "-", "\n\n"]).join(rng.choices(pool, k=n))

    items = [(k, words(rng.choice([3, 5, 9, 10, 14, 30]))) for k in range(25)]
    items += [(100, "single"), (101, None), (102, "..."), (103, items[0][1].upper().replace("Ü", "ü")), (103, items[0][1]), (104, "two two")]
    texts = [None, "", "!!", "single", "a Single, single", "two two two two", *(words(rng.randint(1, 40)) for _ in range(60))]
    texts += [words(5) + " " + rng.choice(items[:25])[1] + "; " + words(7) for _ in range(60)] + [items[3][1]] * 40
    rows = [(k, t, "x", 1) for k, t in enumerate(texts)] + [(3, "single", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, n_words int").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.find_contamination(docs, benchmark, window)
    got = sorted((r.doc_id, r.n_words, r.n_hit, sorted(r["items"])) for r in found.collect())
    assert got == sorted((row[0], *f) for row, f in zip(rows, _brute_contamination([r[1] for r in rows], items, window)))


def test_contamination_without_items_or_documents(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert [tuple(r) for r in contamination.find_contamination(docs, items.limit(0)).collect()] == [(1, 2, 0, [])]
    assert contamination.find_contamination(docs.limit(0), items).collect() == []


def _brute_failures(rows: list[tuple]) -> list[list[bool]]:
    texts = [t or "" for _, t, _ in rows]
    out = []
    for (doc, _, _), text in zip(rows, texts):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        out.append([
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            bool(re.search(r"[#$%&*|]", text)), any(other < doc and t == text for (other, _, _), t in zip(rows, texts))])
    return out


def test_filter_audit_equals_brute_force(spark):
    # made-up words; long and short texts, capitals, marks and copies
    rng = random.Random(3)
    rows = [(1, None, None), (2, "", ""), (2, "", ""), (3, "A b", "web")]
    for k in range(4, 120):
        text = " ".join(f"{rng.choice('abC' if k % 3 else 'ab')}{rng.randint(0, 60 if k % 2 else 5000)}" for _ in range(rng.choice([20, 199, 200, 230])))
        rows.append((k, text + rng.choice(["", "", "$", "é"]), rng.choice(["web", "book", None])))
    rows += [(200 + k, rows[rng.randrange(4, 60)][1], "book") for k in range(40)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, source string, failures int").repartition(3)
    good = {k for k in range(0, 300, 3)}
    marked = filters.mark_text_failures(docs).withColumn("good", F.when(F.col("doc_id") % 3 == 0, 1))
    got = {(r["source"], r.filter_order, r.step): tuple(r)[3:] for r in filters.audit_filter_orders(marked, "ABCDE", lost=("good",)).collect()}

    failures, want = _brute_failures(rows), {}
    shapley = Counter()
    for order in itertools.permutations(range(5)):
        name = "".join("ABCDE"[f] for f in order)
        for part in ("", "web", "book"):
            left = [k for k, r in enumerate(rows) if (r[2] or "") == part]
            everyone = list(left)
            for step, f in enumerate(order):
                gone = [k for k in left if failures[k][f]]
                left = [k for k in left if not failures[k][f]]
                failing = sum(failures[k][f] for k in everyone)
                alone = sum(failures[k][f] and sum(failures[k]) == 1 for k in everyone)
                earlier = failing - sum(failures[k][f] for k in [*gone, *left])
                shapley[part, f] += len(gone)
                want[part, name, step + 1] = [len(left), len(gone), earlier, alone, sum(rows[k][0] in good for k in gone), f]
    assert got == {key: (*v[:5], shapley[key[0], v[5]]) for key, v in want.items()}


def test_filter_audit_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert filters.audit_filter_orders(filters.mark_text_failures(docs), "ABCDE").collect() == []
