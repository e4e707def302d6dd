"""The document operators against plain-Python versions, on small invented rows."""

import hashlib
import os
import random
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from pointsieve.llm import decontamination, jobs, language, mixing, personal_data, quality, simhash, token_counts
from pointsieve.llm.components import connected_components

SCHEMA = "doc_id long, text string, source string, id string, print long, spans string"


def frame(spark, texts, **more):
    rows = [(i, t, f"s{i % 3}", "clash", i, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def invented(n, seed=1, words=300):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(words)]
    return [" ".join(rng.choice(vocabulary) for _ in range(rng.choice([0, 1, 2, 3, 30, 80]))) for _ in range(n)]


ODD_TEXTS = [None, "", " \n\t", "one", "two words", "ünï çödé 文字", "\x01 a\x01b", "x" * 50_000, "a b c " * 3000]


def test_components(spark):
    rng = random.Random(5)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)] + [(900 + i, 901 + i) for i in range(60)] + [(7, 7)]
    parent = {n: n for link in links for n in link}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {n: top(n) for n in found} and len(found) > 100
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_print(text):
    import xxhash

    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("distance", [2, 3])
def test_near_duplicates(spark, distance):
    texts = invented(60) + ODD_TEXTS[:7]
    texts += [t + " extra" for t in texts[:40] if t] + texts[:10]
    prints = [plain_print(t) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            component[i] = min(component[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= distance)
    rows = simhash.near_duplicates(frame(spark, texts), distance=distance).collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == {i: (f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, component))}
    assert any(c != i for i, c in enumerate(component))
    assert simhash.near_duplicates(frame(spark, [])).count() == 0


def test_near_duplicates_gather_no_table_on_the_driver(spark):
    found = simhash.near_duplicates(frame(spark, invented(20)))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_ball_keys_meet_at_every_distance(spark):
    rng = random.Random(3)
    pairs = []
    for _ in range(150):
        a, flips = rng.getrandbits(64), rng.sample(range(64), 3)
        pairs += [(simhash._signed(a), simhash._signed(a ^ sum(1 << f for f in flips[:n]))) for n in range(4)]
    keyed = spark.createDataFrame(pairs, "a long, b long")
    met = F.arrays_overlap(simhash.ball(F.col("a"), 3), simhash.ball(F.col("b"), 3))
    assert keyed.where(~met).count() == 0


@pytest.mark.parametrize("distance", [2, 3])
@pytest.mark.parametrize("paired", [1, 6, 128])
def test_links_connect_crowded_fingerprints(spark, monkeypatch, distance, paired):
    monkeypatch.setattr(simhash, "PAIRED", paired)
    rng = random.Random(distance)
    prints = {0, 1, 1 << 63, (1 << 64) - 1}
    for centre in (rng.getrandbits(64) for _ in range(3)):
        prints |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for _ in range(25)}
    links = simhash.near_links(spark.createDataFrame([(simhash._signed(p),) for p in prints], "print long"), distance).collect()
    assert all(((a ^ b) % (1 << 64)).bit_count() <= distance for a, b in links)

    def components(pairs):
        component = {simhash._signed(p): simhash._signed(p) for p in prints}
        for _ in prints:
            for a, b in pairs:
                component[a] = component[b] = min(component[a], component[b])
        return component

    every = [(simhash._signed(a), simhash._signed(b)) for a in prints for b in prints if 0 < (a ^ b).bit_count() <= distance]
    assert components(links) == components(every)


def plain_words(text):
    return "".join(c if unicodedata.category(c)[0] in "LM" or c.isdecimal() else " " for c in (text or "").lower()).split()


def plain_contained(docs, items, least=0.8):
    runs = lambda t, n: {tuple(w[i : i + n]) for w in [plain_words(t)] for i in range(len(w) - n + 1)}
    for d, doc in enumerate(docs):
        for i, item in enumerate(items):
            if n := min(5, len(plain_words(item))):
                own = runs(item, n)
                shared = len(own & runs(doc, n))
                if shared >= len(own) * least - 1e-9:
                    yield d, i, len(own), shared


def test_contained_items(spark):
    items = [t for t in invented(40, 8) if len(t.split()) > 20] + ["too short", None, "", "Five words are just enough."]
    docs = invented(60, 9) + ODD_TEXTS
    rng = random.Random(2)
    for i, item in enumerate(items[:-4] * 2):  # whole items, and items with altered words
        words = item.upper().split()
        for _ in range(i % 4):
            words[rng.randrange(len(words))] = "changed"
        docs.append(" ".join(["before;", ",".join(words), "after"]))
    docs += ["so five words are just enough for it", "Far too-short!", "too very short", "short"]
    benchmark = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(items)], "item_id long, text string, source string")
    found = decontamination.contained_items(frame(spark, docs), benchmark).collect()
    assert sorted(tuple(r)[:4] for r in found) == sorted(plain_contained(docs, items))
    assert len(found) > 20 and [r.doc_id for r in found if r.item_id == items.index("too short")] == [len(docs) - 3]
    assert decontamination.contained_items(frame(spark, docs), benchmark.limit(0)).count() == 0


def test_contained_items_between_typographic_signs(spark):
    item = "Which of these ten rivers, the café asks, is longest?"  # invented, as are its copies
    spaced = item.replace(" ", "\u00a0")
    docs = [f"He said “{item}” today", f"dit «{item}» ici", f"so—{item[:-1]}—it went", f"well… {spaced}", "the café asks “which of these”", "日本語。" + item]
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    found = decontamination.contained_items(frame(spark, docs), benchmark).collect()
    assert sorted(tuple(r) for r in found) == [(d, 7, 6, 6, 1.0) for d in (0, 1, 2, 3, 5)]


FORMATS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
           r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def plain_spans(text):
    def luhn(d):
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(d))]
        return sum(x - 9 * (x > 9) for x in doubled) % 10 == 0

    tests = [lambda m: True, lambda m: all(int(p) <= 255 for p in m.split(".")),
             lambda m: 12 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d), lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15]
    return sorted((m.start(), kind, m.end()) for kind, p in enumerate(FORMATS) for m in re.finditer(p, text or "") if tests[kind](m[0]))


def test_personal_data(spark):
    rng = random.Random(4)
    bits = ["a", "b.c", "@", ".", "-", "1", "22", "255", "300", " ", " ", "+", "(", ")", "é", "𝒳", "\x01", "4111 1111 1111 1111",
            "+1 (555) 010-9999", "me@mail.example", "10.0.0.1", "_", "%"]  # invented data
    texts = ["".join(rng.choice(bits) for _ in range(rng.randrange(40))) for _ in range(800)] + ODD_TEXTS
    texts += ["9" * 60_000, "a@b" + ".c" * 20_000, "1." * 20_000, "+1" + " " * 20_000]
    keys = ["".join(rng.choice("0123456789abcdef") for _ in range(40)) for _ in range(30)]  # invented keys
    start = len(texts)
    texts += [f"Some text with secret key = '{k}' in it" for k in keys] + ["the secret key = 'QX-99812-zz' as well", "number QX-99812-yy is no secret"]
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in personal_data.find_personal_data(frame(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert [s for s in found[i] if s[1] < 4] == plain_spans(text), text[:200]
    last = len(texts) - 1
    assert [texts[last - 1][a:b] for a, kind, b in found[last - 1] if kind == 4] == ["QX-99812-zz"]
    assert found[last] == [] and all(any(k == 4 or k == 2 for _, k, _ in found[i]) for i in range(start, last))
    masked = {r.doc_id: r for r in personal_data.mask_personal_data(frame(spark, texts)).collect()}
    assert masked[last - 1].text == "the secret key = '<identifier>' as well" and masked[last].text == texts[last]
    assert masked[800].text is None and masked[0].id == "clash" and len(masked) == len(texts)


def test_personal_data_after_one_word(spark):
    rng = random.Random(5)
    keys = ["".join(rng.choice("0123456789abcdef") for _ in range(40)) for _ in range(20)]  # invented keys
    fillers = invented(20, 3)
    texts = [f"{f} word{chr(97 + i)} API_KEY={k}" for i, (f, k) in enumerate(zip(fillers, keys))]
    texts += [keys[0], f"key: {keys[1]}", "API_KEY=QX-99812-zz", "now API_KEY=QX-99812-zy", "the QX-99812-yy", "1" * 40]
    found = {r.doc_id: [texts[r.doc_id][a:b] for a, kind, b in r.spans if kind == 4] for r in
             personal_data.find_personal_data(frame(spark, texts)).collect()}
    known = {i for i, t in enumerate(texts) if plain_spans(t)}  # digits that happen to be a card number
    assert all(found[i] == [k] for i, k in enumerate([*keys, *keys[:2]]) if i not in known) and len(known) < 5
    assert [found[i] for i in range(22, 26)] == [["QX-99812-zz"], ["QX-99812-zy"], [], []]
    alone = personal_data.mask_personal_data(frame(spark, [f"key: {keys[1]}"])).first().text
    assert alone == "key: <identifier>"


def test_personal_data_after_another_identifier(spark):
    rng = random.Random(6)
    keys = ["".join(rng.choice("0123456789abcdef") for _ in range(40)) for _ in range(20)]  # invented keys
    long = "x" * 60
    texts = [f"{f} ref{10000 + i} number {k}" for i, (f, k) in enumerate(zip(invented(20, 3), keys))]
    texts += [f"the {long} word {k}" for k in keys]
    texts += ["so ref12345 number QX99813 it was", f"so {long} word QX99814", f"so y{long} word QX99815"]
    found = personal_data.find_personal_data(frame(spark, texts)).where("doc_id >= 40").orderBy("doc_id").collect()
    assert [[texts[r.doc_id][a:b] for a, kind, b in r.spans if kind == 4] for r in found] == [["QX99813"], ["QX99814"], []]


def vocabulary(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_use_the_cache(spark, scratch):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(vocabulary())
    rng = random.Random(6)
    texts = invented(30) + ODD_TEXTS + ["".join(rng.choice(" \t\n\x1c\x85 ab1,'s<|>é") for _ in range(40)) for _ in range(300)]
    texts += ["a <|endoftext|> b<|endoftext|>", texts[0], texts[5]]
    cache = f"{scratch}/counts"
    want = {i: (len((t or "").encode()), len(model.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)}
    for new, known in ((texts[:100], 0), (texts, 100), (texts, None)):
        rows = token_counts.count_tokens(frame(spark, new), vocabulary(), cache=cache).collect()
        assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in rows} == {i: want[i] for i in range(len(new))}
    stored = spark.read.parquet(cache)
    assert stored.count() == stored.select("digest").distinct().count() == len({t or "" for t in texts})


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "word_bpe_49k.json"])
def test_token_counts_of_other_vocabularies(spark, name):
    texts = ["Hello there, world", None, "  two  spaces "]
    counts = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(frame(spark, texts), vocabulary(name)).collect()}
    assert counts[0] >= 3 and counts[1] == 0 and counts[2] >= 2


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = jobs.document_languages(spark, f"{data_root}/sf0.01").join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    rows = found.collect()
    assert len(rows) > 150 and sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_languages_of_odd_texts(spark):
    learned = language.learn_profiles(spark.createDataFrame(
        [("the cat and the other thing", "en"), ("der hund und die andere sache", "de"), (None, "en"), ("x", None)], "text string, lang string"))
    found = {r.doc_id: r for r in language.identify_languages(frame(spark, [None, "", "12 !", "the other", "und der " * 9000]), learned).collect()}
    assert [found[i].lang_pred for i in range(5)] == ["und", "und", "und", "en", "de"] and found[0].score == 0
    nothing = language.learn_profiles(spark.createDataFrame([], "text string, lang string"))
    assert language.identify_languages(frame(spark, ["some text"]), nothing).first().lang_pred == "und"


def test_quality_of_held_out_documents(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    rows = jobs.document_quality(spark, f"{data_root}/sf0.1").join(labels, "doc_id").where("held_out and quality is not null").collect()
    for label, least in ((1, 0.97), (0, 0.85)):
        own = [r for r in rows if r.quality == label]
        assert len(own) > 30 and sum(r.predicted == label for r in own) >= least * len(own)


def test_quality_of_odd_texts(spark):
    docs = frame(spark, ODD_TEXTS)
    model = quality.learn_quality(docs, spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id long, quality int"))
    scores = [r.score for r in quality.score_quality(docs, model).collect()]
    assert len(scores) == len(ODD_TEXTS) and all(0 <= s <= 1 for s in scores)
    assert quality.score_quality(docs.limit(0), model).count() == 0


def test_mixture_meets_its_budgets(spark):
    sizes = {"big": 3000, "middle": 500, "small": 60, None: 40}
    rows = [(f"{s}-{i}", s, 1 + i % 7, 5) for s, n in sizes.items() for i in range(n)] + [("none", "empty", 0, 5)]
    docs = spark.createDataFrame(rows, "doc_id string, source string, n long, mix_place int")
    have = {s: sum(r[2] for r in rows if r[1] == s) for s in sizes}
    total = sum(have.values())
    mixed = mixing.mix_sources(docs, repeats=3.0, tokens=F.col("n")).collect()
    read = {s: sum(r.mix_tokens for r in mixed if r.source == s) for s in sizes}
    assert max(read[s] / have[s] for s in sizes) == pytest.approx(3.0, abs=0.1)
    assert total - 40 < sum(read.values()) <= total and read["big"] < have["big"]
    counts = {}
    for r in mixed:
        counts[r.doc_id] = counts.get(r.doc_id, 0) + 1
    assert {counts[f"small-{i}"] for i in range(60)} <= {1, 2, 3} and len({(r.doc_id, r.mix_epoch) for r in mixed}) == len(mixed)
    even = mixing.mix_sources(docs, tokens=F.col("n"), budget=400).collect()
    assert all(92 <= sum(r.mix_tokens for r in even if r.source == s) <= 100 for s in sizes)
    assert mixing.mix_sources(docs.limit(0), tokens=F.col("n")).count() == 0


def test_every_stretch_of_the_order_holds_the_weights(spark):
    rows = [(i, "large" if i < 9000 else "small", 10, "id", "own source", 7, 8) for i in range(10_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n long, _id string, _source string, row long, tokens long")
    order = mixing.mix_sources(docs, tokens=F.col("n")).orderBy("mix_place").collect()
    assert len(order) == pytest.approx(10_000, abs=2) and 0 <= order[0].mix_place and order[-1].mix_place <= 1
    for tenth in range(10):
        part = order[tenth * 1000 : (tenth + 1) * 1000]
        assert 430 < sum(r.source == "small" for r in part) < 570
    assert {r[3:7] for r in order} == {("id", "own source", 7, 8)}


def test_exponent_meets_its_limits(spark):
    sources = spark.createDataFrame([(70, 1.0), (20, 2 / 7), (10, 1 / 7)], "tokens long, size double")
    for entropy in (1.0, 0.5, 0.05):  # the sources' own shares have an entropy of 0.8
        mix = mixing.find_exponent(sources, 100.0, None, entropy)
        assert mix.entropy == pytest.approx(entropy, abs=1e-4) and (mix.exponent > 1) == (entropy < 0.8)
    assert mixing.find_exponent(sources, 100.0, None, 2.0).exponent == 0
    assert mixing.find_exponent(sources, 100.0, 1.5, None).repeats == pytest.approx(1.5, abs=1e-4)
    assert mixing.find_exponent(sources, 200.0, 2.0, None).exponent == pytest.approx(1)
    for budget, repeats, entropy in ((200.0, 1.5, None), (100.0, 1.1, 0.5), (100.0, None, -0.1)):
        with pytest.raises(ValueError, match="no mixture"):
            mixing.find_exponent(sources, budget, repeats, entropy)


def test_many_matches_in_one_text(spark):
    # Made up for the test: far more addresses than are counted together, and some text between.
    text = "".join(f"{'é' * (i % 3)} a{i}@b.cd" for i in range(3000)) + " 1.2.3.4"
    found = spark.createDataFrame([(text,)], "text string").select(personal_data.base_spans(F.col("text")).alias("spans")).first().spans
    assert [(r.start, r.kind, r.end) for r in found] == plain_spans(text) and len(found) == 3001


def test_masking_keeps_columns_of_any_name(spark):
    rows = [(1, "write to a@b.cd now", "own", 5, None), (1, "plain", "other", 6, "x"), (None, None, "null", 7, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id string, spans long, text_key string")
    masked = personal_data.mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert sorted(map(tuple, masked.collect()), key=str) == sorted([(1, "write to <email> now", "own", 5, None), *rows[1:]], key=str)


def test_base_spans_digest(spark, data_root):
    rows = jobs.document_personal_data(spark, f"{data_root}/sf0.01").join(
        spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"), "doc_id").collect()
    names = ["email", "ip", "card", "phone"]
    for r in rows:
        spans = plain_spans(r.text)
        assert r.base_sha256 == hashlib.sha256(",".join(f"{names[k]}:{a}:{b}" for a, k, b in spans).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == n for _, k, _ in spans) for n in range(4)]
