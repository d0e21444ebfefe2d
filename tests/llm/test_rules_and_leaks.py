"""URL and quality rules, credentials and benchmark leaks. Every credential here is made up
for the tests."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
import string
from collections import Counter

import corpus_pipeline
import numpy as np
from pyspark.sql import functions as F

from meterbook.llm import decontamination, risk_rules, secrets, url_rules


def test_hosts_paths_and_written_rules(spark):
    rules = [("com", "/", "allow"), ("a.com", "/en/", "block"), ("www.a.com", "/en/", "allow")]
    cases = {
        "http://WWW.A.com/en/x?q#f": ("www.a.com", "/en/x", "www.a.com/en/"),
        "https://b.a.com/en/": ("b.a.com", "/en/", "a.com/en/"),
        "x://a.com/EN/": ("a.com", "/EN/", "com/"),
        "http://xa.com?/en/": ("xa.com", "", None),
        "http://com/": ("com", "/", "com/"),
        "http://É.com#://b/": ("É.com", "", None),
        "a.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    url = F.col("url")
    rows = spark.createDataFrame([(u,) for u in cases], "url string").withColumn("host", url_rules.url_host(url)).withColumn("path", url_rules.url_path(url))
    found = rows.withColumn("rule", url_rules.written_rule(F.col("host"), F.col("path"), rules, lambda r: r[0] + r[1])).collect()
    assert {r.url: (r.host, r.path, r.rule) for r in found} == cases


def test_mined_rules_need_all_their_tokens(spark):
    rows = [(f"http://{h}.org/{p}/{k}", "block" if (h, p) == ("x", "ads") else "allow") for k in range(50) for h in "xy" for p in ("ads", "news")]
    labelled = spark.createDataFrame([*rows, (None, "allow"), ("http://z/", None)], "url string, label string")
    mined = url_rules.mine_rules(labelled, "url", "label")
    ask = ["http://x.org/ads/777", "http://x.org/news/1", "http://y.org/ads/1", "http://unseen/", None, "http://x.org/ads/777"]
    judged = url_rules.label_by_rules(spark.createDataFrame([(u,) for u in ask], "url string"), "url", mined, "default").collect()
    assert sorted((r.url or "", r.mined_label) for r in judged) == sorted(
        [("http://x.org/ads/777", "block")] * 2 + [("http://x.org/news/1", "allow"), ("http://y.org/ads/1", "allow"), ("http://unseen/", "default"), ("", "default")]
    )
    none = url_rules.mine_rules(labelled.where("label = 'other'"), "url", "label")
    assert {r.mined_label for r in url_rules.label_by_rules(labelled, "url", none, "default").collect()} == {"default"}


def test_tokens_found_mostly_on_unlabelled_pages_make_no_rule(spark):
    rows = [(f"http://a.net/en/{k}", "block") for k in range(50)] + [(f"http://b.net/ads/{k}", "block") for k in range(50)]
    rows += [(f"http://c.org/en/{k}", None) for k in range(100)] + [("http://d.org/ads/1", None)]
    pages = spark.createDataFrame(rows, "url string, label string")
    mined = url_rules.mine_rules(pages, "url", "label")
    found = {tuple(r.tokens): r.confidence for r in mined.collect()}
    assert ("path en",) not in found and found["path ads",] == 50 / 51 and found["host net",] == 1
    judged = url_rules.label_by_rules(pages.where("label IS NULL"), "url", mined, "allow").groupBy("mined_label").count().collect()
    assert {r.mined_label: r["count"] for r in judged} == {"allow": 100, "block": 1}


def test_rules_must_foretell_sources_hidden_from_them(spark):
    kinds = {("a.net", "x"): "one", ("b.net", "y"): "two", ("a.com", "x"): "three", ("b.com", "z"): "four", ("c.com", "ads"): "five", ("d.org", "ads"): None, ("e.net", "w"): None}
    labels = {"one": "block", "two": "block", "three": "allow", "four": "allow", "five": "block", None: None}
    rows = [(f"http://{host}/{part}/{k}", labels[source], source) for (host, part), source in kinds.items() for k in range(40)]
    pages = spark.createDataFrame([*rows, (None, "allow", "six"), ("http://f.net/", None, "six")], "url string, label string, source string")
    mined = url_rules.mine_rules(pages, "url", "label", "source")
    # Brute force over all sets of tokens: learn without one source, then ask about its pages.
    urls = [({f"host {t}" for t in host.split(".")} | {f"path {part}", "path 0"}, labels[s], s) for (host, part), s in kinds.items() if s]
    want = set()
    for size in range(1, 5):
        for tokens in {c for held, _, _ in urls for c in itertools.combinations(sorted(held), size)}:
            met = [(label, s) for held, label, s in urls if held >= set(tokens)]
            for label in ("allow", "block"):
                tested = [one == label for one, s in met if (rest := [x for x, other in met if other != s]) and set(rest) == {label}]
                if tested and all(tested):
                    want.add((tokens, label))
    assert {(tuple(sorted(r.tokens)), r.label) for r in mined.collect()} == want and (("host net",), "block") in want
    odd = pages.where("label IS NULL").selectExpr("url", "'kept' AS best", "1 AS mined_tokens", "2 AS salt", "3 AS `row`", "map(1, 2) AS `a.b`", "'old' AS mined_label")
    judged = url_rules.label_by_rules(odd, "url", mined, "allow")
    assert judged.columns == odd.columns
    found = Counter((r.url.split("/")[2], r.best, r.mined_tokens, r.salt, r.row, r["a.b"][1], r.mined_label) for r in judged.collect())
    assert found == {(host, "kept", 1, 2, 3, 2, label): n for host, label, n in (("d.org", "allow", 40), ("e.net", "block", 40), ("f.net", "block", 1))}


def test_text_signals_match_brute_force(spark):
    pick = random.Random(8)
    texts = ["".join(pick.choices(["a", "b", "ab", " ", " ", "\t", "\n", "#", "é\x85", "<|>", "\r\n"], k=pick.randrange(200))) for _ in range(150)]
    texts += [None, "", " \n ", "a a a", "a a a a", "a b c a b c", "x\n\nx\n \nx", "word " * 3000]
    want = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want.append((len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in risk_rules.with_signals(docs, ["doc_id"]).collect()}
    assert found == dict(enumerate(want))


def test_binomial_tail_is_exact(spark):
    cases = [(k, n) for n in (1, 7, 100, 1500) for k in (0, 1, 3, 20) if k <= n]
    rows = spark.createDataFrame(cases, "lost long, total long").withColumn("p", risk_rules.binomial_tail(F.col("lost"), F.col("total"), 0.02)).collect()
    for r in rows:
        exact = sum(math.comb(r.total, k) * 0.02**k * 0.98 ** (r.total - k) for k in range(r.lost + 1))
        assert r.p == 1.0 if r.lost >= 0.02 * r.total else abs(r.p / exact - 1) < 1e-6


def test_cutoffs_are_strict_only_where_labels_prove_them(spark):
    rows = [("many", k / 5000) for k in range(5000)] + [("few", 0.0)] * 20 + [(None, 0.0)] * 3000
    good = spark.createDataFrame(rows, "lang string, share double")
    cutoffs = risk_rules.controlled_cutoffs(good, "lang", {"share": (0.5, 0.97, 0.99, 0.999)}, risk=0.02)
    assert {r.lang: r.cutoff for r in cutoffs.collect()} == {"many": 0.99, None: 0.5}
    passed = good.select("lang", "share", risk_rules.passes_rules(cutoffs, "lang").alias("ok")).where("NOT ok").collect()
    assert len(passed) == 49 and {r.lang for r in passed} == {"many"}


def test_joint_rules_need_few_labels(spark):
    rows = [(lang, 0.01, 0.0) for lang in "abcd" for _ in range(217)] + [("e", 0.0, 0.0)] * 200
    signals = {"x": (0.5, 0.1, 0.001), "y": (0.4, 0.2)}
    steps = risk_rules.joint_rules(signals)
    assert steps[0] == {"x": 0.5} and steps[-1] == {"x": 0.001, "y": 0.2} and len(steps) == 5
    good = spark.createDataFrame(rows, "lang string, x double, y double")
    enough = risk_rules.controlled_cutoffs(good.where("lang != 'e'"), "lang", signals).collect()
    assert {(r.lang, r.signal, r.cutoff) for r in enough} == {(lang, s, c) for lang in "abcd" for s, c in (("x", 0.1), ("y", 0.4))}
    assert not risk_rules.controlled_cutoffs(good, "lang", signals).where("lang = 'e'").count()


def keys(pick: random.Random, n: int) -> list[str]:
    """Made-up keys of one format: a prefix, eight digits and twelve letters."""
    return ["kx" + "".join(pick.choices(string.digits, k=8)) + "".join(pick.choices("ghijklmnop", k=12)) for _ in range(n)]


def test_credentials_by_pattern_and_by_learned_format(spark):
    pick = random.Random(6)
    taught, bare = keys(pick, 200), keys(pick, 30)
    texts = [f"é token = '{k}' and more" for k in taught] + [f"see {k} there" for k in bare]
    first = len(texts)
    texts += ["password: short", "API_KEY=abcdef", "AKIA" + "Q7" * 8, "AKIAQ7", "0123456789abcdef01234567", "plain words 2024-01-02", None, "", "secret=abcdefg secret:hijklmn"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.spans] for r in secrets.scan_secrets(docs).collect()}
    assert all(found[k] == [("assign", f"token = '{key}")] for k, key in enumerate(taught))
    assert sum(found[200 + k] == [("format", key)] for k, key in enumerate(bare)) >= 28
    assert [found[first + k] for k in range(9)] == [
        [], [("assign", "API_KEY=abcdef")], [("access", "AKIA" + "Q7" * 8)], [], [("hex", "0123456789abcdef01234567")], [], [], [],
        [("assign", "secret=abcdefg"), ("assign", "secret:hijklmn")],
    ]
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(docs).collect()}
    assert masked[0] == "é [secret]' and more" and masked[first] == texts[first] and masked[first + 6] is None
    assert masked[first + 8] == "[secret] [secret]"


def test_edited_benchmark_items_are_found_and_clean_texts_kept(spark):
    pick = random.Random(9)
    words = ["".join(pick.choices(string.ascii_lowercase, k=5)) for _ in range(3000)]
    text = lambda n: pick.choices(words, k=n)
    items = [text(pick.randint(12, 50)) for _ in range(60)]
    docs, leaks = [], set()
    for k, item in enumerate(items):
        edited = list(item)
        for _ in range(len(item) // 10):
            at = pick.randrange(len(edited))
            edited[at : at + pick.randint(0, 1)] = pick.choice([[], ["other"]])
        docs += [(3 * k, " ".join(text(80) + item + text(9))), (3 * k + 1, " ".join(edited).upper()), (3 * k + 2, " ".join(text(150)))]
        leaks |= {(3 * k, k), (3 * k + 1, k)}
    docs += [(900, None), (901, ""), (902, "same " * 9000), (0, " ".join(text(50)))]
    benchmark = spark.createDataFrame([*((k, " ".join(i)) for k, i in enumerate(items)), (100, "too short"), (101, None)], "item_id int, text string")
    table = spark.createDataFrame([(a, b, 1) for a, b in docs], "doc_id int, text string, item_id int")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_benchmark_passages(table, benchmark, block_items=25).collect()}
    assert found <= leaks and {(3 * k, k) for k in range(60)} <= found and len(found) >= 117
    kept = decontamination.drop_contaminated(table, benchmark).select("doc_id").collect()
    assert sorted(r.doc_id for r in kept if r.doc_id % 3 == 2 or r.doc_id >= 900) == sorted([*range(2, 180, 3), 900, 901, 902])
    assert sum(r.doc_id == 0 for r in kept) == 1  # the row without the item
    assert decontamination.find_benchmark_passages(table, benchmark.limit(0)).count() == 0


def test_search_by_walks_finds_what_comparing_everything_finds(spark):
    pick = random.Random(12)
    words = ["".join(pick.choices(string.ascii_lowercase, k=4)) for _ in range(60)]
    items = [(k, " ".join(pick.choices(words, k=pick.choice((8, 12, 20))))) for k in range(30)]
    texts = [None, "", "word " * 3000]
    for _, item in items * 4:
        edited = item.split()
        for _ in range(pick.randint(0, len(edited) // 3)):
            at = pick.randrange(len(edited))
            edited[at : at + pick.randint(0, 1)] = pick.choice([[], [pick.choice(words)]])
        texts.append(" ".join(pick.choices(words, k=pick.randrange(30)) + edited + pick.choices(words, k=pick.randrange(30))))
    number = {w: k + 1 for k, w in enumerate(words)}
    ids = lambda text: np.array([number.get(w, 0) for w in (text or "").split()], np.int32)
    want = {}
    for t, text in enumerate(texts):
        for k, item in items:
            edits = decontamination.passage_distance(ids(item), ids(text))[0]
            if edits <= int(0.2 * len(ids(item))):
                want[t, k] = edits
    search = lambda **options: {(t, k): edits for t, k, edits, _, _ in decontamination.PassageIndex.build(items, **options).search(texts)}
    assert search(most_repeats=0) == want  # without walks every place is compared
    walked = search()
    assert want.items() >= walked.items() and len(walked) >= 0.95 * len(want) >= 60


def test_distance_to_a_passage_matches_the_full_table():
    pick = random.Random(7)
    for _ in range(200):
        item, region = pick.choices(range(4), k=pick.randint(1, 8)), pick.choices(range(4), k=pick.randint(1, 14))

        def distance(a, b):
            row = list(range(len(b) + 1))
            for i, x in enumerate(a, 1):
                last, row[0] = row[0], i
                for j, y in enumerate(b, 1):
                    last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
            return row[-1]

        edits, start, end = decontamination.passage_distance(np.array(item), np.array(region))
        assert edits == min(distance(item, region[a:b]) for a in range(len(region) + 1) for b in range(a, len(region) + 1))
        assert edits == distance(item, region[start:end])


def test_every_stage_of_the_corpus_keeps_its_columns(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs.limit(0), folder)
        assert kept.columns == docs.columns and kept.count() == 0, name
    packed = corpus_pipeline.run(spark, folder)
    assert 0 < packed.select("doc_id").distinct().count() < docs.select("doc_id").distinct().count()
