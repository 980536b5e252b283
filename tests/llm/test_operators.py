"""Text operators on small rows, odd ones included, against brute force, round trips or held-out labels.

All texts, credentials and chat turns here are made up for the tests.
"""

from __future__ import annotations

import io
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from paylanes.llm import (chat_format, decontamination, quality_model, quality_rules, secret_scan, shingle_join,
                          source_mix, token_counts, token_files, url_filter)
from paylanes.session import new_run_dir

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, text_length string"


def prose(seed: int, n: int) -> str:
    chance = random.Random(seed)
    return " ".join(chance.choice(["the", "of", "and"]) if i % 4 == 0 else
                    "".join(chance.choices("aeiourstln", k=chance.randint(3, 9))) for i in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 120).split()
    near = [" ".join(base[:k] + [f"new{k}"] + base[k + 1:]) for k in range(5, 115, 5)]
    texts = [" ".join(base), *near, prose(2, 60), prose(2, 60).upper(), prose(3, 4), prose(3, 4), "", None, " \n\t ",
             " wide blanks  and   runs \n of them ", "word", prose(4, 30_000), prose(5, 40) + "\n" + prose(6, 80),
             prose(7, 80) + "\n" + prose(6, 80), "<|endoftext|> within<|endoftext|>  text"]
    return [(i, t, None if i % 7 == 0 else f"s{i % 4}", "x") for i, t in enumerate(texts)]


def shingle_set(text: str | None) -> set:
    words = WORDS.findall((text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(spark, docs):
    sets = {i: shingle_set(t) for i, t, *_ in docs}
    group = {i: i for i in sets}
    for _ in sets:  # labels spread along links until none changes
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    rows = spark.createDataFrame([*docs, docs[3], (None, docs[0][1], None, None)], DOCS)
    found = shingle_join.near_duplicates(rows).collect()
    assert len(found) == len(docs) + 2
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == \
        {(i, len(s), group[i]) for i, s in sets.items()}
    assert [r.component_id for r in found if r.doc_id is None] == [None]


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    one, other, third = prose(31, 60), prose(32, 60), prose(33, 60)
    rows = [(1, one), (1, one), (2, one + " more"), (3, other), (3, one), (None, third), (None, third + " more"), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    assert len(kept) == 3 and {(1, one), (3, other)} <= set(kept)
    assert [i for i, t in kept if t.startswith(third)] == [None]


def test_columns_of_any_name_survive_the_pipeline_stages(spark):
    docs = spark.createDataFrame([(1, prose(51, 60), 7, 8, "x"), (2, prose(51, 60), 9, 8, "y"), (3, prose(52, 60), 7, 7, "z")],
                                 "doc_id long, text string, _row long, `a.b` long, id string")
    one = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    clean = decontamination.clean(one, spark.createDataFrame([(1, prose(52, 40))], "item_id long, text string"))
    assert clean.columns == docs.columns
    assert [tuple(r) for r in clean.collect()] == [tuple(docs.first())]


def test_long_lists_of_numbers_are_read(spark):
    item = "List the first numbers after 10 that a baker can divide among 3 children"
    docs = spark.createDataFrame([(1, ",".join(["17"] * 1_000_000) + " " + item)], "doc_id long, text string")
    found = decontamination.contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert [(r.doc_id, r.covered) for r in found.collect()] == [(1, 1.0)]


def test_rows_of_groups_are_chosen_without_shuffling_texts(spark):
    docs = spark.createDataFrame([(i, f"one two three four five six {i // 2}", "en", "s") for i in range(20)],
                                 "doc_id long, text string, lang string, source string")
    tables, threshold = spark.catalog.listTables(), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1  # that of the chosen row numbers
        assert sorted(r.doc_id for r in kept.collect()) == list(range(0, 20, 2))
        assert spark.catalog.listTables() == tables
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_near_duplicates_of_nothing(spark):
    assert shingle_join.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_rules_keep_prose_and_all_columns(spark, docs):
    rows = spark.createDataFrame([*docs, (90, "BUY!!! $$$ *** " * 30, None, None)], DOCS)
    kept = quality_rules.passing(rows)
    assert kept.columns == rows.columns
    ids = {r.doc_id for r in kept.collect()}
    assert {0, 1, 23} <= ids and not ids & {25, 27, 28, 29, 90}


def test_short_texts_may_lack_stop_words(spark):
    plain = "Fresh bread rolls sold daily near our harbour market hall"
    long = " ".join(f"word{i}" for i in range(60))
    kept = quality_rules.passing(spark.createDataFrame([(1, plain), (2, long)], "doc_id long, text string"))
    assert [r.doc_id for r in kept.collect()] == [1]


def test_copies_count_once_in_the_training_sample(spark):
    rows = [("the same text", 1)] * 500 + [(f"text {i}", i % 2) for i in range(20)] + [(None, None)]
    assert quality_model.training_sample(spark.createDataFrame(rows, "text string, label int"), 100).count() == 21


def test_repeated_words_are_counted_once(spark):
    text = "a b c d e f a b c d e g a b c d e"
    measured = quality_rules.measures(spark.createDataFrame([(text,), (None,)], "text string")).collect()
    assert [r.measured.n_repeat_words for r in measured] == [15, 0]


def test_benchmark_items_with_other_values(spark):
    item = "If a train leaves at 40 km per hour and another at 40 km per hour follows, when do they meet again"
    same = item.replace("40", "75")
    mixed = item.replace("40", "75", 1)
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (None, item)], "item_id long, text string")
    rows = [(1, f"{prose(8, 50)} {item} {prose(9, 50)}"), (2, f"{prose(8, 50)} {same}"), (3, mixed), (4, prose(9, 90)),
            (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.changed for r in decontamination.contaminated(docs, benchmark).collect()}
    assert found == {1: False, 2: True}
    assert {r.doc_id for r in decontamination.clean(docs, benchmark).collect()} == {3, 4, 5, 6}
    assert decontamination.contaminated(docs, benchmark.limit(0)).count() == 0


def test_benchmark_items_that_share_an_id_or_have_none(spark):
    items = [(0, prose(41, 20)), (0, prose(42, 20)), (None, prose(43, 20))]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(items)], "doc_id long, text string")
    found = decontamination.contaminated(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 0), (2, None)}


def test_benchmark_items_in_other_letters(spark):
    item = "Each morning the baker Janet sells 16 rolls to Peter and gives the others to her old neighbour"
    rows = [(1, f"{prose(8, 50)} {item.upper()} {prose(9, 50)}"), (2, item.lower()), (3, prose(8, 50).upper())]
    found = decontamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"),
                                         spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.start, r.covered, r.changed) for r in found} == {(1, 50, 1.0, False), (2, 0, 1.0, False)}


def test_benchmark_items_with_longer_names_and_added_words(spark):
    item = ("Every day the ducks of Janet lay sixteen eggs and three of them are eaten for breakfast by Janet before "
            "she bakes muffins for her friends with four more and then sells what is left at the market where Janet "
            "gets two coins for each fresh egg so how much does she make")
    longer = item.replace("Janet", "Mary Ann")
    added = item.replace("three of", "about three of").replace("muffins for", "sweet muffins for").replace("what is", "all what is")
    two_names = longer.replace("Mary Ann", "Eve", 1)
    rows = [(1, f"{prose(8, 50)} {longer}"), (2, f"{prose(8, 50)} {added}"), (3, two_names), (4, item[:90] + prose(9, 60))]
    found = decontamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"),
                                         spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.changed) for r in found} == {(1, True), (2, False)}


def test_mix_comes_near_targets_and_repeats(spark):
    rows = [(i, prose(i, 5 + i % 9), None if i % 10 == 0 else "big" if i % 3 else f"s{i % 5}", None) for i in range(600)]
    rows += [(None, None, "empty", None), (1000, "", "empty", None)]
    docs = spark.createDataFrame(rows, DOCS)
    taken = source_mix.mix(docs).select("row.doc_id", "row.source", "size", "source_size", "target", "copies")
    first = sorted(map(str, taken.collect()))
    assert first == sorted(map(str, taken.collect())) and len(first) == len(rows)
    sums = taken.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("n"), F.first("target").alias("t"),
                                       F.first("source_size").alias("s"), F.max("copies").alias("c")).collect()
    assert all(abs(r.n - r.t) <= 14 and r.t <= 2 * r.s + 1e-6 and r.c <= 2 for r in sums)
    assert sum(r.t for r in sums) == pytest.approx(1.5 * sum(r.s for r in sums))
    assert source_mix.mixed(docs).columns == docs.columns


def test_tokens_survive_files(spark, docs):
    from tokenizers import Tokenizer
    path, folder = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), new_run_dir(spark, "token-test")
    library, start = Tokenizer.from_file(path), 0
    manifest = token_files.write_tokens(spark.createDataFrame(docs, DOCS), folder, path, 2)
    found = {r.id: (r.start, np.frombuffer(r.tokens, "<u4").tolist()) for r in token_files.read_tokens(spark, folder, manifest).collect()}
    for i, text, *_ in docs:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert found[i] == (start, ids), i
        start += len(ids)
    empty = token_files.write_tokens(spark.createDataFrame([], DOCS), folder, path, 2)
    assert token_files.read_tokens(spark, folder, empty).count() == 0


def test_token_file_reads_only_wanted_frames_and_notices_damage():
    class File(io.BytesIO):
        def size(self):
            return len(self.getvalue())

    out = io.BytesIO()
    tokens = np.arange(900_000, dtype=np.uint32)
    token_files.write_file(out, [(np.arange(9), tokens, np.arange(10) * 100_000)])
    data = bytearray(out.getvalue())
    data[100] ^= 1  # damages the first frame
    assert [(i, at, t[0]) for i, at, t in token_files.read_file(File(bytes(data)), {7})] == [(7, 700_000, 700_000)]
    with pytest.raises(ValueError):
        list(token_files.read_file(File(bytes(data))))


def test_token_counts_come_from_the_cache_again(spark, docs):
    from tokenizers import Tokenizer
    path, cache = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), new_run_dir(spark, "count-test")
    library, rows = Tokenizer.from_file(path), spark.createDataFrame([*docs, docs[0]], DOCS)
    for _ in range(2):
        found = token_counts.count_tokens(rows, path, cache).collect()
        assert len(found) == len(docs) + 1
        for r in found:
            text = docs[r.doc_id][1] or ""
            assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids))
    assert spark.read.parquet(cache).count() == len({t or "" for _, t, *_ in docs})


def test_weak_secrets_need_a_counterpart(spark):
    key, name = "aB3" + "xY7z" * 9 + "Q", "Q7ZK" * 5
    rows = [(1, f"id {name} and {key} at https://api.example.com/x"), (2, f"only {name}"), (3, f"only {key}"),
            (4, f"{name} {'far ' * 200} {key}"), (5, None), (6, "\U0001f600 Password: 'hunter2hunter2' secret=short"),
            (6, "AKIA" + "A1" * 8)]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")) \
        .select("doc_id", secret_scan.describe(F.col("certain")).alias("c"), secret_scan.describe(F.col("linked")).alias("l")).collect()
    assert sorted((r.doc_id, r.c, r.l) for r in found) == [
        (1, "", "identifier:3:23,key:28:68,endpoint:72:95"), (2, "", ""), (3, "", ""), (4, "", ""), (5, "", ""),
        (6, "access:0:20", ""), (6, "assign:2:27", "")]


def test_keys_after_an_equals_sign_padded_or_long(spark):
    # credentials made up for the test
    name, key = "AKIA" + "A1" * 8, "aB3" + "xY7z" * 9 + "Q"
    keys = [key, key + "ab=", key + "a==", key * 3]
    rows = [(i, f"AWS_ACCESS_KEY_ID={name}\nAWS_SECRET_ACCESS_KEY={k}\n") for i, k in enumerate(keys)]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")) \
        .select("doc_id", secret_scan.describe(F.col("linked")).alias("l")).collect()
    assert {r.doc_id: r.l for r in found} == {i: f"key:61:{61 + len(k)}" for i, k in enumerate(keys)}


def test_best_branch_is_formatted_and_read_back(spark):
    told = "<|im_end|>\n\\</s>[INST]<|\\"
    rows = [("t", 1, None, "user", told, 0.0), ("t", 2, 1, "assistant", "weak", 0.1), ("t", 3, 1, "assistant", told, 0.9),
            ("t", 4, 3, "odd\nrole", None, None), ("t", 5, 4, "assistant", "end", 0.9), ("round", 1, 2, "user", "x", 1.0),
            ("round", 2, 1, "user", "y", 1.0), (None, 1, None, "user", "z", 1.0), ("orphan", 7, 99, None, "", 1.0)]
    messages = spark.createDataFrame(rows, "tree string, node long, parent long, role string, text string, score double")
    found = {r.tree: r for r in chat_format.format_chats(messages).select(
        "tree", chat_format.read_turns(F.col("formatted")).alias("turns"),
        chat_format.read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()}
    assert set(found) == {"t", "orphan"}
    assert [tuple(t) for t in found["t"].turns] == [("user", told), ("assistant", told), ("odd\nrole", ""), ("assistant", "end")]
    assert found["t"].learned == told + "end"


def test_urls_follow_the_longest_rule_then_the_list(spark):
    urls = ["http://www.Example.com/en/a?x", "https://m.example.com/en/1", "http://a.net/es/", "http://a.net/de", "ftp://bad.org/x/#y",
            "no scheme", None, "http://notexample.com/en/", "http://bad.org/xx", "http://example.com"]
    rules = spark.createDataFrame([("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
                                   ("net", "/es/", "block")], "host string, path string, verdict string")
    listed = spark.createDataFrame([("https://BAD.org/x?q",), (None,)], "url string")
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules, listed).collect()}
    assert found == {0: ("www.example.com/en/", "allow"), 1: ("example.com/en/", "block"), 2: ("net/es/", "block"), 3: (None, "allow"),
                     4: (None, "block"), 5: (None, "allow"), 6: (None, "allow"), 7: ("com/", "allow"), 8: (None, "allow"), 9: (None, "allow")}
    assert url_filter.judge_urls(pages, rules.limit(0), listed.limit(0)).filter("verdict = 'allow'").count() == len(urls)


def test_quality_model_learns_from_held_in_labels(spark):
    rows = [(prose(i, 60) if i % 2 else prose(i, 60).replace(" ", "!! ").upper(), i % 2) for i in range(300)]
    model = quality_model.fit(spark.createDataFrame([*rows[:200], (None, None)], "text string, label int"))
    held_out = spark.createDataFrame([*[(i, t) for i, (t, _) in enumerate(rows[200:])], (-1, None)], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in quality_model.score(held_out, model).collect()}
    assert sum((scores[i] > 0.5) == (i % 2 == 1) for i in range(100)) >= 97
    assert 0 <= scores[-1] <= 1
