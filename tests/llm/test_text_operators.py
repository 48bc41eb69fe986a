import hashlib
import math
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gleaner.llm import decontaminate, id_coder, jaccard_join, language, licenses, mixing, personal_data, quality_classifier, quality_rules, queries, token_counts, token_store

WORD = re.compile("[^\x20\x09-\x0d]+")


def docs_of(spark, texts):
    """Documents numbered from 1, with extra columns whose names clash with those of results."""
    rows = [(i, t, i, "x") for i, t in enumerate(texts, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, score long, hash string").repartition(3)


def odd_texts(seed=1):
    rng = random.Random(seed)
    vocab = ["the", "of", "Café", "x#", "|", "a", "12", "über", "!!"] + [f"w{i}" for i in range(200)]
    texts = [None, "", " \n\t\x0b", "a", "a a a a a a a a a a a a", "one line\none line\n \none line", "\x1f\x85     z"]
    texts += ["".join(rng.choice(vocab) + rng.choice("  \n\t") for _ in range(rng.randint(1, 60))) for _ in range(60)]
    block = "p q r s t u v w x y z "
    return texts + [block * 3 + "end", "w " + block + "mid " + block, "long " * 3000, texts[-1], texts[-1]]


def repeated_words(words):
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    return len({i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)})


def test_fault_counts_equal_plain_python(spark):
    texts = odd_texts()
    found = dict(docs_of(spark, texts).select("doc_id", quality_rules.fault_counts(F.col("text"))).collect())
    for i, text in enumerate(texts, 1):
        words = WORD.findall(text or "")
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        symbols = sum(c in "#*$%&|<>" for c in text or "")
        assert tuple(found[i]) == (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), repeated_words(words)), text


def prose(rng, n):
    return " ".join(rng.choice(["ta", "lo", "mi", "re", "so"]) + rng.choice(["na", "ke", "pu"]) + rng.choice("aeiou") for _ in range(n)) + "."


def test_ratio_rejects_what_is_unlike_trusted_text(spark):
    rng = random.Random(5)
    good = [prose(rng, 80) for _ in range(60)]
    bad = [prose(rng, 80).replace(" ", " ### ") for _ in range(15)]
    rows = quality_rules.with_quality(docs_of(spark, good + bad + [None])).select("doc_id", "quality.kept").collect()
    assert {i for i, kept in rows if kept} == set(range(1, 61))
    assert quality_rules.with_quality(docs_of(spark, [])).count() == 0


def plain_log_ratios(texts, trusted, half):
    """The mean log ratio of every text by plain counting."""
    grams = [[w[i : i + 4] for w in WORD.findall(t or "") for i in range(max(1, len(w) - 3))] for t in texts]
    n, t = [Counter(), Counter()], [Counter(), Counter()]
    for g, good, h in zip(grams, trusted, half):
        n[h].update(g)
        t[h].update(g if good else ())
    kinds, found = len(n[0] | n[1]), []
    for g, h in zip(grams, half):
        all_n, all_t = n[1 - h], t[1 - h]
        rate = lambda c, seen: math.log((seen + 1) / (c.total() + kinds))
        once = lambda c: rate(c, sum(k == 1 for k in c.values()))
        new = min(0, once(all_t) - once(all_n))
        ratio = lambda x: rate(all_t, all_t[x]) - rate(all_n, all_n[x]) if all_n[x] else new
        found.append(sum(map(ratio, g)) / max(1, len(g)) if all_t else 0)
    return found


def test_log_ratios_equal_plain_counting(spark, monkeypatch):
    rng = random.Random(8)
    texts = [prose(rng, 60) for _ in range(60)] + ["".join(rng.choice("qxzkvw#") + " " * (rng.random() < 0.2) for _ in range(300)) for _ in range(20)] + [None, "", "a b c"]
    texts += texts[:3]
    trusted = [t is not None and "#" not in t for t in texts]
    docs = docs_of(spark, texts).withColumn("text_hash", F.lit("x")).withColumn("quality", F.lit(1))
    halves = dict(docs.select("doc_id", quality_rules.half(F.col("text"))).collect())
    expected = plain_log_ratios(texts, trusted, [halves[i + 1] for i in range(len(texts))])

    def check():
        rows = quality_rules.with_quality(docs, ~F.contains("text", F.lit("#"))).collect()
        assert len(rows) == len(texts) and all(r.text_hash == "x" for r in rows)
        for r in rows:
            ratio = None if r.quality.base_failed else expected[r.doc_id - 1]
            assert r.quality.log_ratio == (ratio if ratio is None else pytest.approx(ratio, abs=1e-4)), r.text
            assert r.quality.kept == (ratio is not None and r.quality.log_ratio >= quality_rules.LEAST_RATIO)

    check()
    monkeypatch.setattr(quality_rules, "FREQUENT", 4)  # nearly all n-grams are joined
    monkeypatch.setattr(quality_rules, "_PIECE", 50)
    check()
    good = quality_rules.of_good_quality(docs)
    assert good.columns == docs.columns and {r.quality for r in good.collect()} == {1}


def test_every_run_of_characters_is_a_row(spark, monkeypatch):
    monkeypatch.setattr(quality_rules, "_PIECE", 50)
    texts = odd_texts()
    found = quality_rules.ngrams(docs_of(spark, texts), F.col("doc_id")).groupBy("doc_id").count().collect()
    expected = {i: sum(max(1, len(w) - 3) for w in WORD.findall(t or "")) for i, t in enumerate(texts, 1)}
    assert dict(found) == {i: n for i, n in expected.items() if n}


def test_a_document_has_no_say_in_its_own_score(spark):
    rng = random.Random(9)
    odd = "".join(rng.choice("bcdfghjklm") + " " * (rng.random() < 0.2) for _ in range(400))
    docs = docs_of(spark, [prose(rng, 60) for _ in range(40)] + [odd] * 2)
    scores = lambda trusted: {r.doc_id: r.log_ratio for r in quality_rules.with_quality(docs, trusted).select("doc_id", "quality.log_ratio").collect()}
    flagged, plain = scores(F.lit(True)), scores(F.col("text") != odd)
    assert flagged[41] == flagged[42] and plain[41] == plain[42] == pytest.approx(flagged[41], abs=0.2)


def test_benchmark_items_are_found_also_with_other_values(spark):
    item = "A train leaves the old station at 12 km from home and Carla waits for 12 minutes before the second train comes"
    changed = item.replace("12", "37").replace("Carla", "Bruno")
    torn = item.replace("12 km", "15 km").replace("12 minutes", "99 minutes")  # one value of the item for two others
    rng = random.Random(2)
    around = lambda text: prose(rng, 20) + "\n" + text + ". " + prose(rng, 30)
    docs = docs_of(spark, [around(item), around(changed), around(torn), prose(rng, 60), None, "", around(item[:40])])
    benchmark = spark.createDataFrame([(7, item), (7, item), (8, "too short"), (9, None)], "item_id long, text string")
    rows = decontaminate.benchmark_matches(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.changed > 0) for r in rows} == {(1, 7, False), (2, 7, True)}
    kept = decontaminate.without_benchmark(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {3, 4, 5, 6, 7}
    assert decontaminate.without_benchmark(docs, benchmark.limit(0)).count() == 7


def test_benchmark_items_are_found_with_changed_words(spark):
    item = "a train leaves the old station at noon and the guard Carla waits near the door before the second train comes"
    texts = {
        "added": item.replace("the guard", "the very guard"),
        "left out": item.replace("noon and", "noon"),
        "replaced": item.replace("guard", "porter"),
        "longer name": item.replace("Carla", "Bruna Silva"),
    }
    short = item.split()[2:18]
    texts |= {"short, added": " ".join([*short[:8], "quite", *short[8:]]), "short, replaced": " ".join([*short[:8], "quite", *short[9:]])}
    rng = random.Random(3)
    docs = docs_of(spark, [f"{prose(rng, 20)} {t}. {prose(rng, 20)}" for t in texts.values()] + [prose(rng, 60)])
    benchmark = spark.createDataFrame([(1, item), (2, " ".join(short))], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.benchmark_matches(docs, benchmark).collect()}
    assert {(1, 1), (2, 1), (3, 1), (4, 1), (5, 2), (6, 2)} <= found and all(i < 7 for i, _ in found)


def test_windows_are_filtered_as_rows(spark, monkeypatch, capsys):
    stages = {}
    write = decontaminate.write_stage
    monkeypatch.setattr(decontaminate, "write_stage", lambda df, path: write(stages.setdefault(path.rsplit("/", 1)[1], df), path))
    text = "some words that stand in a row and make two windows"
    benchmark = spark.createDataFrame([(1, text), (2, "only three words")], "item_id long, text string")
    found = decontaminate.benchmark_matches(docs_of(spark, [text, "here are only three words"]), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 2)}
    capsys.readouterr()
    stages["candidates"].explain()
    assert any("Filter" in line and "getbit" in line for line in capsys.readouterr().out.splitlines())


def test_benchmark_items_without_a_template_are_found(spark):
    items = ["What is the capital of France?", "12 + 7 = 19, 8 + 5 = 13, 4 + 9 = 13, 6 + 6 = 12", "水的沸点是多少度", "富士山"]
    rng = random.Random(4)
    docs = docs_of(spark, [f"{prose(rng, 9)} {t} {prose(rng, 9)}" for t in items[:2]] + [f"请问{t}呢" for t in items[2:]] + ["What is the capital of Spain?", "富山"])
    benchmark = spark.createDataFrame(list(enumerate(items, 1)), "item_id long, text string")
    assert sorted((r.doc_id, r.item_id, r.share) for r in decontaminate.benchmark_matches(docs, benchmark).collect()) == [(i, i, 1.0) for i in range(1, 5)]


def test_benchmark_items_are_found_in_any_case_and_wrapping(spark):
    item = "then Anna met Bruno and Carla at Dover while Emil and Frida took Greta to Halle for tea"
    texts = [item.lower(), item.upper(), item.replace(" ", "\n"), item.replace(" ", "  ")]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = decontaminate.benchmark_matches(docs_of(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.share, r.changed) for r in found) == [(i, 1.0, 0) for i in range(1, 5)]


def test_targets_stop_at_three_times_the_size():
    targets = mixing.weighted_targets({"b": 100, "a": 10, None: 5, "c": 50})
    assert targets["a"] == 30 and sum(targets.values()) == pytest.approx(165)
    assert (targets["b"] / 2, targets["c"]) == pytest.approx((targets[None] / 5 if targets[None] < 15 else targets["b"] / 2, targets["b"] / 2))
    assert mixing.weighted_targets({}) == {} and mixing.weighted_targets({"a": 0}) == {"a": 0}


def test_mix_meets_its_targets(spark, monkeypatch):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(0, 50), rng.choice(["a", "b", "b", "b", "c", None])) for i in range(600)]
    docs = spark.createDataFrame(rows + [(900, None, "a"), (901, None, "empty"), rows[0]], "doc_id long, text string, source string")
    plan = mixing.mixing_plan(docs)
    found = mixing.with_copies(docs, plan).select("source", "mix.*").collect()
    assert len(found) == 603 and max(r.copies for r in found) <= 3
    for source in ("a", "b", "c", None):
        own = [r for r in found if r.source == source]
        assert abs(sum(r.copies * r["size"] for r in own) - own[0].target) <= 60
    mix = mixing.mixed(docs)
    assert mix.columns == docs.columns
    assert mix.count() == sum(r.copies for r in found)
    monkeypatch.setattr(mixing, "_FEW_SOURCES", 0)
    assert Counter(mixing.with_copies(docs, plan).select("source", "mix.*").collect()) == Counter(found)


def test_columns_with_working_names_stay(spark):
    # Made-up columns with the names that the operators use on the way.
    texts = [f"{w} b c d e f g" for w in "aaxyz"]
    docs = docs_of(spark, texts).withColumn("source", F.lit("s"))
    for name in ("mix", "plan", "part", "row", "copies", "text_key", "kept_id", "kept_key", "found_id", "found_key", "_key", "_plan", "component"):
        docs = docs.withColumn(name, F.lit(name))
    benchmark = spark.createDataFrame([(1, "x b c d e f g")], "item_id long, text string")
    for found, ids in ((mixing.mixed(docs), {1, 2, 3, 4, 5}), (jaccard_join.one_of_each(docs), {1, 3, 4, 5}), (decontaminate.without_benchmark(docs, benchmark), {1, 2, 4, 5})):
        assert found.columns == docs.columns
        rows = found.collect()
        assert {r.doc_id for r in rows} == ids and all(r.mix == "mix" and r._plan == "_plan" and r.kept_key == "kept_key" for r in rows)


@pytest.mark.parametrize("ids", [[], [5], [0] * 20000, [65535] * 8192, "random", "text", [65536], [2**32 - 1, 0] * 9000, "wide"])
def test_id_coder_round_trip(ids):
    rng = np.random.default_rng(1)
    ids = {"random": rng.integers(0, 65536, 30000), "wide": rng.zipf(1.2, 50000) % 200_000, "text": rng.zipf(1.3, 50000) % 65536}.get(ids, ids) if isinstance(ids, str) else ids
    ids = np.array(ids, np.uint32)
    chunk = id_coder.encode_ids(ids)
    assert (id_coder.decode_ids(chunk) == ids).all()
    if len(ids) > 10:
        with pytest.raises(ValueError, match="checksum"):
            id_coder.decode_ids(chunk[:-30] + bytes([chunk[-30] ^ 1]) + chunk[-29:])


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


def test_token_files_hold_what_the_tokenizer_gives(spark, scratch_dir, tokenizer_dir, monkeypatch):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    texts = odd_texts(3) + ["it's  5 o'clock  Élan<|endoftext|> !", "x" * 3000]
    token_store.write_tokens(docs_of(spark, texts), f"{tokenizer_dir}/byte_bpe_50k.json", f"{scratch_dir}/ids")
    found = {r.doc_id: r for r in token_store.stored_documents(spark, f"{scratch_dir}/ids").collect()}
    ids = dict(token_store.read_token_ids(spark, f"{scratch_dir}/ids").collect())
    start = 0
    for i, text in enumerate(texts, 1):
        own = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert ids[i] == own
        assert tuple(found[i]) == (i, start, len(own), zlib.crc32(np.array(own, "<u4").tobytes()))
        start += len(own)


def test_long_texts_are_encoded_in_parts(tokenizer_dir, monkeypatch):
    encode = token_store.TextEncoder(f"{tokenizer_dir}/byte_bpe_50k.json")
    texts = [t or "" for t in odd_texts(5)]
    whole = [encode(t) for t in texts]
    monkeypatch.setattr(token_store, "_PART", 7)
    assert [encode(t) for t in texts] == whole


def test_words_of_any_script_are_encoded_once_and_together(tokenizer_dir, monkeypatch):
    encoder = token_store.TextEncoder(f"{tokenizer_dir}/byte_bpe_50k.json")
    given, encode = [], encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda texts: given.extend(texts) or encode(texts))
    words = ["мир", "дом", "été", "'ll", "(a)", "x\u3000", "\u2003 y", "12", "\n\n", "\u00a0", "語", "<|endoftext|>"]
    texts = [sep.join(words[i:] + words[:i]) for i in range(len(words)) for sep in (" ", "", "\n", " , ")]
    ids, counts = encoder.encode(pa.array(texts + [" мир дом" * 5000]))
    expected = [e.ids for e in encoder.tokenizer.encode_batch(texts + [" мир дом" * 5000], add_special_tokens=False)]
    assert [part[:-1].tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == expected
    given.clear()
    encoder.encode(pa.array([" кот, пёс; кот, (сад)" * 1000]))
    assert len(given) == 1 and len(given[0]) < 40


def test_repeated_words_are_encoded_once(tokenizer_dir, monkeypatch):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    encoder = token_store.TextEncoder(f"{tokenizer_dir}/byte_bpe_50k.json")
    given, encode = [], encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda texts: given.extend(texts) or encode(texts))
    rng = random.Random(4)
    signs = [*"ab'stSL  \n\n\t\r.,!1९ é 　世ß\u0085\u001c-<|", "<|endoftext|>", "'ll", " the", "\r\n"]
    texts = [None, "", *("".join(rng.choices(signs, k=rng.randint(0, 40))) for _ in range(3000)), "the cat, and the dog. " * 5000]
    for _ in range(2):
        ids, lengths = encoder.encode(pa.array(texts))
        expected = [[*e.ids, 0] for e in tokenizer.encode_batch_fast([t or "" for t in texts], add_special_tokens=False)]
        assert lengths.tolist() == [len(e) for e in expected] and ids.tolist() == [i for e in expected for i in e]
    assert sum(map(len, given)) < sum(len(t or "") for t in texts) / 2
    monkeypatch.setattr(token_store, "_REMEMBERED", 100)
    for _ in range(2):
        again, _ = encoder.encode(pa.array(texts))
        assert (again == ids).all()


def test_licences(spark):
    rng = random.Random(6)
    notice = licenses.NOTICES["gpl-3"][0]
    texts = [
        "Released UNDER the-MIT license. Also cc by nc, cc by-nc 4.0",
        "z " * 5 + notice.replace("redistribute it", "hand it on").replace("either ", ""),
        "under the apache license of the mit",
        None,
        "",
        "the of license and by " * 500,
        "é apache licensé version 2 apache license version 2.0",
    ]
    rows = {r.doc_id: r for r in licenses.licenses(docs_of(spark, texts)).collect()}
    assert [tuple(p) for p in rows[1].places] == [(1, "mit"), (6, "cc-by-nc"), (9, "cc-by-nc")]
    assert [s.label for s in rows[2].spans] == ["gpl-3"] and rows[2].spans[0].first == 5 and rows[2].places == []
    assert not rows[3].places and not rows[4].places and rows[4].n_words == 0 and rows[4].score == 0 and not rows[6].places
    assert [tuple(p) for p in rows[7].places] == [(5, "apache-2")]
    automaton = licenses.LicenseAutomaton({"a b a": "x", "b a b": "y"}, {"n": ("a b a b b a", "b b")})
    for _ in range(200):
        words = [rng.choice("abc") for _ in range(30)]
        found = automaton.scan(" ".join(words))["places"]
        assert found == [(i, {"aba": "x", "bab": "y"}[w]) for i in range(28) if (w := "".join(words[i : i + 3])) in ("aba", "bab")]


def test_related_licences_keep_their_own_labels():
    automaton = licenses.LicenseAutomaton()
    for label, notices in licenses.NOTICES.items():
        for notice in notices:
            assert [s["label"] for s in automaton.scan(f"zz {notice} zz")["spans"]] == [label], notice
    text = " zz ".join([licenses.NOTICES["isc"][0], licenses.NOTICES["gpl-2"][0]] * 3)
    assert [s["label"] for s in automaton.scan(text)["spans"]] == ["isc", "gpl-2"] * 3
    assert not automaton.scan(licenses.NOTICES["gpl-3"][0].replace("version 3", "version 9"))["spans"]


def test_phrases_of_any_length_are_found():
    automaton = licenses.LicenseAutomaton({"isc license": "isc", "unlicense": "none"})
    assert automaton.scan("zz ISC license zz unlicense")["places"] == [(1, "isc"), (4, "none")]


def plain_spans(text):
    """The same forms as single patterns, tried from left to right."""
    found = [(*m.span(), 0) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(*m.span(), 1) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[ -]", "", m[0])
        if 14 <= len(digits) <= 19 and personal_data.luhn(digits):
            found.append((*m.span(), 2))
    found += [(*m.span(), 3) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return [(a, b, personal_data.KINDS[k]) for a, b, k in sorted(found, key=lambda f: (f[0], f[2]))]


def test_known_forms_equal_plain_patterns():
    rng = random.Random(8)
    parts = ["a", "@", "@b.c", ".", "-", " ", "+1", "(555) 0", "4111111111111111", "1.2.3.4", "255", "0", "é", "x@y", "7"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 14)))
        assert personal_data.known_forms(text) == plain_spans(text), text
    assert personal_data.luhn("4111111111111111") and not personal_data.luhn("4111111111111112")


def test_patterns_reveal_unknown_identifiers(spark):
    # All people and numbers are made up for this test.
    rng = random.Random(9)
    texts = [f"{prose(rng, 5)} my contact address ann{i}@mail.example {prose(rng, 5)}" for i in range(12)]
    texts += [f"Ünder my contact address: id-{77000 + i}, {prose(rng, 4)}" for i in range(2)] + [None, "", "my contact address", "see 12345678 there"]
    rows = {r.doc_id: r for r in personal_data.personal_data(docs_of(spark, [t and t.replace("address:", "address") for t in texts])).collect()}
    assert all(len(rows[i].known) == 1 and not rows[i].found for i in range(1, 13))
    found = rows[13].found
    assert len(found) == 1 and texts[12].replace("address:", "address")[found[0].start : found[0].end] == "id-77000"
    assert not any(rows[i].found or rows[i].known for i in range(15, 19))


def test_long_texts_take_time_in_proportion(spark):
    # All addresses and numbers are made up for this test.
    texts = ["é " + " ".join(f"my contact address ann{i}@mail.example or contact address id-{70000 + i}" for i in range(n)) for n in (3, 60_000)]
    start = time.monotonic()
    rows = {r.doc_id: r for r in personal_data.personal_data(docs_of(spark, texts)).collect()}
    assert time.monotonic() - start < 100  # reading on from the start of the text for each hit takes many times as long
    for i, text in enumerate(texts, 1):
        assert len(rows[i].known) == len(rows[i].found) == text.count("id-")
        assert all(text[s.start : s.end].startswith("id-") for s in rows[i].found[-3:])


def test_nine_of_ten_identifiers_of_unknown_form_are_found(spark):
    # All people and numbers are made up for this test.
    rng = random.Random(12)
    forms = [lambda i: f"ann{i}@mail.example", lambda i: f"+49 30 {5550000 + i}", lambda i: f"10.0.{i % 250}.7"]
    unknown = [lambda i: f"KD-{40000 + i}", lambda i: f"{i:04d}/77-{i:04d}", lambda i: f"ref{123456 + i}x"]
    asked = ["write to me at", "you can reach", "his account was", "registered under number"]
    texts, planted = [], {}
    for i in range(400):
        value = rng.choice(unknown if i % 4 == 0 else forms)(i)
        texts.append(f"{prose(rng, 8)} {rng.choice(asked)} {value} {prose(rng, 8)}")
        if i % 4 == 0:
            planted[i + 1] = value
    rows = personal_data.personal_data(docs_of(spark, texts)).collect()
    found = {(r.doc_id, texts[r.doc_id - 1][s.start : s.end]) for r in rows for s in r.found}
    assert len(found & set(planted.items())) >= 0.9 * len(planted) and len(found - set(planted.items())) <= 4


def test_patterns_may_be_any_number_and_stay_a_table(spark):
    # All people and numbers are made up for this test.
    texts = [f"w{i // 4} contact {f'ann{i}@mail.example' if i % 4 else f'id-{77000 + i}'}" for i in range(40)]
    patterns = personal_data.learn_patterns(docs_of(spark, texts))
    assert patterns.count() == 10 and patterns.columns == ["context", "kind"]
    rows = personal_data.personal_data(docs_of(spark, texts), patterns).collect()
    assert {r.doc_id for r in rows if r.found} == set(range(1, 41, 4))


def test_revealed_identifiers_lead_to_new_patterns(spark):
    # All people and numbers are made up for this test.
    texts = [f"so my contact address ann{i}@mail.example" for i in range(12)] + [f"so my contact address id-{77000 + i}" for i in range(4)]
    texts += [f"the customer number id-{77000 + i}" for i in range(5)] + ["the customer number total"]
    rows = {r.doc_id: r for r in personal_data.personal_data(docs_of(spark, texts)).collect()}
    assert all(len(rows[i].found) == 1 for i in range(13, 22)) and not rows[22].found


def test_token_counts_equal_the_unigram_tokenizer(spark, tokenizer_dir):
    from tokenizers import Tokenizer, models, pre_tokenizers

    pieces = token_counts.vocabulary(f"{tokenizer_dir}/piece_bpe_32k.model")
    tied = [("<unk>", 0.0), ("▁", -2.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("ba", -2.0), ("aba", -3.0), ("▁a", -3.0)] + [(f"<0x{i:02X}>", -9.0) for i in range(256)]
    for vocab in (pieces, tied):
        tokenizer = Tokenizer(models.Unigram(vocab, 0, True))
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=False)
        texts = odd_texts(4) + ["  two  spaces ", "梦\U0001f600\U0001f600 x", "abab baba ab a b aabba"]
        found = dict(token_counts.token_counts(docs_of(spark, texts), vocab).collect())
        for i, text in enumerate(texts, 1):
            assert found[i] == len(tokenizer.encode(text or "", add_special_tokens=False).ids), text


def test_a_unigram_model_keeps_its_own_scores(monkeypatch):
    import sentencepiece

    class Model:
        """Stands in for a unigram model, made up for this test."""

        pieces = [("<unk>", 0.0), ("a", -1.25), ("b", -2.0)]

        def __init__(self, model_file):
            assert model_file == "made-up.model"

        def __len__(self):
            return len(self.pieces)

        def id_to_piece(self, i):
            return self.pieces[i][0]

        def get_score(self, i):
            return self.pieces[i][1]

    monkeypatch.setattr(sentencepiece, "SentencePieceProcessor", Model)
    assert token_counts.vocabulary("made-up.model") == Model.pieces


def test_quality_classifier_on_unseen_documents(spark):
    rng = random.Random(10)
    texts = [prose(rng, 60) if i % 3 else prose(rng, 60).replace(" ", "%% ") for i in range(300)] + [None, ""]
    labels = spark.createDataFrame([(i, int((i - 1) % 3 > 0)) for i in range(1, 201)] + [(None, 1), (5, None)], "doc_id long, quality int")
    docs = docs_of(spark, texts)
    rows = dict(quality_classifier.with_scores(docs, quality_classifier.train(docs, labels)).collect())
    assert len(rows) == 302 and all(0 <= s <= 1 for s in rows.values())
    assert sum((rows[i] >= 0.5) == ((i - 1) % 3 > 0) for i in range(201, 301)) >= 98
    assert quality_classifier.fit([]).score(pa.array(["x", None])).tolist() == [0.5, 0.5]


def test_language_of_unseen_documents(spark):
    rng = random.Random(11)
    speak = {"xx": lambda: prose(rng, 30), "yy": lambda: " ".join(rng.choice(["übz", "grö", "kni"]) + rng.choice(["ff", "ßt"]) for _ in range(30))}
    rows = [(i, speak["xx" if i % 4 else "yy"](), "xx" if i % 4 else "yy") for i in range(400)]
    rows += [(900, None, "xx"), (901, "12 !", "xx"), (902, speak["yy"](), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.with_language(docs, language.train(docs.where("doc_id < 300 OR doc_id >= 900"))).collect()}
    assert sum(found[i].lang_pred == rows[i][2] for i in range(300, 400)) >= 98
    assert found[900].lang_pred == found[901].lang_pred == "und" and found[902].lang_pred == "yy"


def test_subwords_do_not_depend_on_pieces(monkeypatch):
    texts = pa.array(["abcdef", None, "é", "xyz xyz xyz", ""])
    model = language.LanguageModel(["a", "b"], np.random.default_rng(1).normal(size=(2, language.BUCKETS)))
    whole = model.scores(texts)
    monkeypatch.setattr(language, "_PIECE", 5)
    assert np.allclose(model.scores(texts), whole)
    assert np.allclose(model.scores(texts.slice(3, 1)), whole[3:4])


JOBS = [
    queries.near_duplicate_groups, queries.license_labels, queries.token_files, queries.quality_verdicts, queries.quality_scores, queries.source_mix,
    queries.document_languages, queries.personal_data_spans, queries.unigram_token_counts,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_jobs_return_a_row_for_each_odd_document(spark, odd_dir, job):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    rows = job(spark, odd_dir).select("doc_id").collect()
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in docs.select("doc_id").collect())


def test_digest_of_spans(spark, odd_dir):
    texts = {(r.doc_id, r.text) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    expected = {(i, hashlib.sha256(",".join(f"{k}:{a}:{b}" for a, b, k in plain_spans(t or "")).encode()).hexdigest()) for i, t in texts}
    assert {(r.doc_id, r.base_sha256) for r in queries.personal_data_spans(spark, odd_dir).collect()} == expected


def test_pipeline_keeps_the_columns_and_stores_the_mix(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), odd_dir).columns == docs.columns
    stored = corpus_pipeline.run(spark, odd_dir)
    assert stored.columns == ["doc_id", "start", "n_tokens", "ids_crc32"] and stored.count() > 0
