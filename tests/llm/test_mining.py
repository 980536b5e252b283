"""Merges, resampling and phrase mining on small made-up texts, against a library or brute force."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paylanes.llm import collocations, importance, merge_codec, shingle_join, token_counts, token_files
from paylanes.llm.shingle_join import near_duplicates
from paylanes.session import new_run_dir, work_root

DOCS = "doc_id long, text string, lang string, source string, n long, id long"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    chance = random.Random(3)
    words = ["The", "of", "sea", "blue", "ship", "harbour", "7", "é漢", "x-ray", "don't"]
    made = [" ".join(chance.choices(words, range(10, 0, -1), k=chance.randint(1, 90))) + chance.choice(["", ".", "\n\n", " \t"])
            for _ in range(200)]
    made += ["red blue sea, " * 40, None, "", " \n ", "a" * 5000 + "b" * 300, "<|endoftext|>x <|endoftext|>", "wide  blanks 　 here"]
    return made + [made[0]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "en", "de"][i % 3], "s", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[1]], DOCS)


def thue_morse(n: int) -> str:
    return "".join("ab"[bin(i).count("1") % 2] for i in range(n))


def test_merges_equal_the_tokenizers_library(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    sha256 = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = merge_codec.decode(merge_codec.encode(docs, path), path).collect()
    digests = {tuple(r) for r in merge_codec.round_trip(docs, path).collect()}
    assert len(found) == len(texts) + 1
    assert len(digests) == len(texts)
    for row in found:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert bytes(row.tokens) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert (row.doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(row.decoded)) in digests
        assert row.decoded == library.decode(ids, skip_special_tokens=False) == (texts[row.doc_id] or "")
    assert merge_codec.encode(docs.limit(0), path).count() == 0


def test_broken_ids_decode_to_replacement_characters(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    ids = library.encode("漢字", add_special_tokens=False).ids[:-1]
    rows = spark.createDataFrame([(bytearray(b"".join(i.to_bytes(4, "little") for i in ids)),), (None,)], "tokens binary")
    assert [r.decoded for r in merge_codec.decode(rows, path).collect()] == [library.decode(ids), ""]


def test_long_words_that_a_weak_hash_confuses(spark):
    one = thue_morse(1024)
    other = one.translate(str.maketrans("ab", "ba"))
    docs = spark.createDataFrame([(1, one), (2, other)], "doc_id long, text string").coalesce(1)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    want = {i: Tokenizer.from_file(path).encode(t).ids for i, t in ((1, one), (2, other))}
    assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, path, new_run_dir(spark, "counts")).collect()} \
        == {i: len(ids) for i, ids in want.items()}
    folder = new_run_dir(spark, "tokens")
    read = token_files.read_tokens(spark, folder, token_files.write_tokens(docs, folder, path, 2)).collect()
    assert {r.id: bytes(r.tokens) for r in read} == {i: b"".join(t.to_bytes(4, "little") for t in [*ids, 2]) for i, ids in want.items()}
    assert {r.component_id for r in near_duplicates(docs).collect()} == {1, 2}


def brute_resample(rows, target, percent, least, longest, buckets):
    def features(text):
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    own, others = Counter(), Counter()
    for _, text in rows:
        own.update(features(text)[1])
    for text in target:
        others.update(features(text)[1])
    total, total_target, found = sum(own.values()), sum(others.values()), []
    for i, text in rows:
        n, ids = features(text)
        weight = sum(math.floor(1000 * math.log((others[b] + 1) * (total + buckets) / ((own[b] + 1) * (total_target + buckets))))
                     for b in ids) // max(len(ids), 1)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        found.append([i, len(ids), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n])
    fit = sorted((-r[3], r[0], k) for k, r in enumerate(found) if r[4] >= least)
    ranks = {k: place + 1 for place, (_, _, k) in enumerate(fit[:len(fit) * percent // 100])}
    return sorted((r[0], r[1], r[2], r[3], ranks.get(k)) for k, r in enumerate(found))


@pytest.mark.parametrize("percent, longest", [(10, 1), (50, 3), (100, 1)])
def test_resampling_equals_brute_force(spark, docs, texts, percent, longest):
    target = spark.createDataFrame([("The blue ship",), (None,), ("harbour " * 70,)], "text string")
    found = importance.resample(docs.dropDuplicates(["doc_id"]), target, percent, 20, longest, 97)
    want = brute_resample(list(enumerate(texts)), ["The blue ship", None, "harbour " * 70], percent, 20, longest, 97)
    assert sorted(map(tuple, found.collect())) == want


def test_resampling_repeated_rows_and_null_ids(spark):
    text = "one two three " * 9
    docs = spark.createDataFrame([(5, text)] * 6 + [(None, text)] * 2 + [(7, None)], "doc_id long, text string")
    found = importance.resample(docs, docs.limit(0), 50).collect()
    assert len(found) == 9
    assert sorted(r.rank for r in found if r.rank) == [1, 2, 3, 4]
    assert importance.resample(docs.limit(0), docs).count() == 0


def brute_phrases(rows, longest, least, top):
    counts, sizes = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    frequent = {p: n for p, n in counts.items() if len(p) > 2 and n >= least}
    found = []
    for (lang, *words), a in frequent.items():
        inside = any(q[0] == lang and len(q) > len(words) + 1 and 100 * n >= 80 * a
                     and any(list(q[i:i + len(words)]) == words for i in range(1, len(q))) for q, n in frequent.items())
        if not inside:
            cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]], k) for k in range(1, len(words))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for x, y, k in cuts)
            found.append((lang, -score, -a, " ".join(words).encode(), left, right))
    ranks, out = Counter(), []
    for lang, score, a, phrase, left, right in sorted(found):
        ranks[lang] += 1
        if ranks[lang] <= top:
            out.append((lang, ranks[lang], phrase.decode(), -a, left, right, sizes[lang], -score))
    return out


@pytest.mark.parametrize("least, top", [(5, 2000), (12, 10)])
def test_phrases_equal_brute_force(monkeypatch, docs, texts, least, top):
    found = collocations.collocations(docs, least=least, top=top)
    rows = [(r.lang, r.text) for r in docs.collect()]
    assert sorted(map(tuple, found.collect())) == brute_phrases(rows, 4, least, top)


def test_dense_and_sparse_tiles_count_alike():
    import numpy as np
    chance = np.random.default_rng(5)
    a, b = (np.minimum(chance.zipf(1.3, 60_000), 5000) - 1 for _ in range(2))
    left, right, n, place = collocations.count_pairs(a, b)
    assert dict(zip(zip(left.tolist(), right.tolist()), n.tolist())) == Counter(zip(a.tolist(), b.tolist()))
    assert (left[place] == a).all() and (right[place] == b).all()


def test_phrases_of_many_chunks_equal_brute_force(docs):
    found = collocations.collocations(docs.repartition(7), least=5)
    assert sorted(map(tuple, found.collect())) == brute_phrases([(r.lang, r.text) for r in docs.collect()], 4, 5, 2000)


def test_a_chunk_sends_all_its_pairs_in_one_row_for_each_bucket():
    import numpy as np
    import pyarrow as pa
    words = np.concatenate([np.arange(1, 5001), [0], np.arange(1, 5001)])  # 4,999 pairs, twice each
    chunk = pa.table({"chunk": [3], "length": [1], "bucket": [0], "ids": [collocations._pack(words)]})
    sent = collocations._send_pairs(2, 8)(chunk)
    assert sent.num_rows == 8
    counted = [collocations._add_up(2, 8, 2)(sent.slice(i, 1)).to_pylist() for i in range(8)]
    frequent = [f for rows in counted for r in rows if r["frequent"] is not None for f in r["frequent"]]
    assert sorted((f["a"], f["b"], f["n"]) for f in frequent) == [(i, i + 1, 2) for i in range(1, 5000)]
    assert len({f["id"] for f in frequent}) == 4999 and {r["chunk"] for rows in counted for r in rows} == {3, None}


def test_phrases_of_nothing(docs):
    assert collocations.collocations(docs.limit(0)).count() == 0
    assert collocations.collocations(docs.select(F.lit(None).alias("text"), F.lit(None).alias("lang"))).count() == 0


def test_stored_texts_are_joined_without_a_shuffle(spark):
    rows = spark.createDataFrame([(i, f"text {i}") for i in range(20)], "id long, text string")
    table, texts = shingle_join._dealt_texts(rows)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = rows.select("id").join(texts, "id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert joined.count() == 20 and plan.count("Exchange") == 1  # that of the ids
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.sql(f"DROP TABLE {table}")


def test_near_duplicates_leave_no_table_behind(spark):
    docs = spark.createDataFrame([(i, "one two three four five six seven") for i in range(3)], "doc_id long, text string")
    before = spark.catalog.listTables()
    assert {r.component_id for r in near_duplicates(docs).collect()} == {0}
    assert spark.catalog.listTables() == before


def test_near_duplicates_remove_the_texts_they_stored(spark):
    docs = spark.createDataFrame([(i, "one two three four five six seven" + " eight" * (i % 2)) for i in range(4)],
                                 "doc_id long, text string")
    texts = lambda: {name for name in os.listdir(work_root(spark)) if name.startswith("texts-")}
    before = texts()
    assert {r.component_id for r in near_duplicates(docs, percent=50).collect()} == {0}
    assert texts() == before
