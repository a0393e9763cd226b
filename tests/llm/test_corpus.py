"""The corpus operators against brute force, exact round trips and held-out accuracy.

All texts here are made up for the tests, credentials included.
"""

from __future__ import annotations

import gc
import hashlib
import math
import os
import random
import re
import weakref
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from quarry.llm import (benchmark, html, language_id, language_model, neighbours, packing, repeats, secrets, similar,
                        token_files)
from quarry.llm.encoding import WordEncoder
from quarry.llm.queries import tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, score string"  # the last column clashes with results


def _texts() -> dict[int, str | None]:
    """Random texts with copies, near copies, shared passages, nulls, blanks and one long text."""
    chance = random.Random(3)
    names = ["".join(chance.choices("abcdefgh", k=chance.randint(1, 6))) for _ in range(400)]
    new = lambda n: [chance.choice(names) for _ in range(n)]
    passage, base = new(50), new(120)
    texts = {i: " ".join(new(chance.randint(1, 150))) for i in range(60)}
    texts |= {i: " ".join(new(20) + passage + new(20)) for i in range(60, 70)}
    texts |= {i: " ".join(base) for i in range(70, 80)}
    for i in range(80, 100):
        near = list(base)
        for _ in range(chance.randint(1, 4)):
            near[chance.randrange(len(near))] = "Changed%d" % i
        texts[i] = "\t".join(near).upper() if i % 2 else "  ".join(near)
    return texts | {100: None, 101: "", 102: " \n ", 103: "one", 104: "One", 105: "two words", 106: " ".join(new(30_000)), 107: "é ß 漢字 🙂 d'été\x1c x"}


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "xx", "?") for i, t in texts.items()], DOCS).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def _ids(texts):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}


def _crc(ids) -> int:
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def test_encoding_by_words_equals_whole_texts(texts):
    odd = [*texts.values(), "a\r\nb\tc  d", "<|endoftext|> x<|endoftext|>", "I'll don't", "é ́e", "ΑΣ ΣΑ"]
    tokenizer = Tokenizer.from_file(tokenizer_file())
    got = WordEncoder(tokenizer_file()).encode(odd)
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in odd]


def test_an_encoder_is_freed_after_its_last_use():
    encoder = WordEncoder(tokenizer_file())
    assert encoder.encode(["some words, again some words"])
    left = weakref.ref(encoder)
    gc.disable()
    try:
        del encoder
        assert left() is None
    finally:
        gc.enable()


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_bit_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 2 ** bits, 1001, dtype=np.uint64).astype("<u4")
    packed = token_files.pack_bits(ids, bits)
    assert len(packed) == -(-1001 * bits // 8) and (token_files.unpack_bits(packed, bits, 1001) == ids).all()


def test_token_files(spark, docs, texts, nothing, tmp_path):
    manifest = token_files.write_token_files(docs, tokenizer_file(), folder=str(tmp_path / "tokens"))
    rows = {r["doc_id"]: r for r in token_files.read_documents(spark, manifest).collect()}
    start = 0
    for i, ids in sorted(_ids(texts).items()):
        assert (rows[i]["start"], rows[i]["n_tokens"], rows[i]["ids_crc32"]) == (start, len(ids) + 1, _crc(ids + [1]))
        start += len(ids) + 1
    file = token_files.TokenFile(manifest.orderBy(F.desc("tokens")).first()["path"])
    whole = np.concatenate([ids for _, _, ids in file])
    assert (file.read(4090, 5000) == whole[4090:9090]).all() and len(file.read(file.tokens, 5)) == 0
    assert token_files.read_documents(spark, token_files.write_token_files(nothing, tokenizer_file())).count() == 0


def test_packing(docs, texts, nothing):
    ids, size = _ids(texts), 128
    rows = packing.pack_documents(docs, tokenizer_file(), size=size).collect()
    assert Counter(r["doc_id"] for r in rows) == {i: -(-(len(x) + 1) // size) for i, x in ids.items()}
    for r in rows:
        assert r["ids_crc32"] == _crc((ids[r["doc_id"]] + [0])[r["start"]:r["start"] + r["length"]])
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= size and len(ends) <= 1.02 * sum(ends.values()) / size + 1
    assert packing.pack_documents(nothing, tokenizer_file()).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_packing_plan_uses_every_piece_once(seed):
    chance = random.Random(seed)
    counts = {chance.randint(1, 64): chance.randint(1, 500) for _ in range(30)}
    plan, used = packing.plan_sequences(counts, 64), Counter()
    for lengths, times in plan:
        assert sum(lengths) <= 64 and times > 0
        for length in lengths:
            used[length] += times
    assert used == counts


def test_repeated_passages(docs, texts, nothing):
    width = 9
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    seen = Counter(tuple(w[k:k + width]) for w in words.values() for k in range(len(w) - width + 1))
    rows = {r["doc_id"]: r for r in repeats.remove_repeats(docs, width=width).collect()}
    for i, w in words.items():
        keep = [True] * len(w)
        for k in range(len(w) - width + 1):
            if seen[tuple(w[k:k + width])] > 1:
                keep[k:k + width] = [False] * width
        kept = " ".join(x for x, y in zip(w, keep) if y)
        assert (rows[i]["n_words"], rows[i]["n_removed"], rows[i]["text"]) == (len(w), keep.count(False), kept)
    assert repeats.remove_repeats(nothing).count() == 0


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80), (1, 50)])
def test_similar_documents(docs, texts, nothing, width, percent):
    sets = {}
    for i, t in texts.items():
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    rows = similar.similar_groups(docs, width, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {i: (len(sets[i]), group[i]) for i in sets}
    if width == 5:
        assert similar.similar_groups(nothing, width, percent).count() == 0


def test_language_model(docs, texts, nothing):
    held = F.col("doc_id") % 5 == 0
    rows = {r["doc_id"]: r for r in language_model.score_texts(docs, held).collect()}
    words = {i: WORD.findall((t or "").translate({c: c + 32 for c in range(65, 91)})) + [None] for i, t in texts.items()}
    counts = Counter(w for i, ws in words.items() if i % 5 for w in ws)
    total = sum(counts.values())
    for i, ws in words.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws)
        assert rows[i]["base_score"] == pytest.approx(base) and rows[i]["train_tokens"] == total
        assert (rows[i]["n_tokens"], rows[i]["n_known"]) == (len(ws), sum(counts[w] > 0 for w in ws)) and rows[i]["score"] < 0
    tested = [r for i, r in rows.items() if i % 5 == 0]
    assert sum(r["score"] for r in tested) > sum(r["base_score"] for r in tested)
    assert language_model.score_texts(nothing, held).count() == 0


def test_unseen_words_share_what_is_left_for_them(spark):
    chance = random.Random(5)
    names = ["".join(chance.choices("abcdefgh", k=6)) for _ in range(2000)]
    rows = [(i, " ".join(chance.choices(names, k=200))) for i in range(1, 40)] + [(50, "rare"), (100, "rare"), (101, "zqxj"), (102, "q#7k!zzv")]
    found = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 100)
    score = {r["doc_id"]: r["score"] for r in found.collect()}
    assert score[100] > score[101] > score[102]


def test_word_order_tells_what_comes_next(spark):
    """Texts that follow learned word pairs score far above the same words in another order; the factors add up to one."""
    chance = random.Random(8)
    names = ["".join(chance.choices("abcdefgh", k=5)) for _ in range(300)]
    follows = {name: chance.sample(names, 3) for name in names}

    def chain(length):
        words = [chance.choice(names)]
        while len(words) < length:
            words.append(chance.choice(follows[words[-1]]))
        return words

    tested = [chain(200) for _ in range(5)]
    rows = [(i, " ".join(chain(200))) for i in range(100, 300)] + [(i, " ".join(t)) for i, t in enumerate(tested)]
    rows += [(10 + i, " ".join(chance.sample(t, len(t)))) for i, t in enumerate(tested)]
    found = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 100)
    score = {r["doc_id"]: (r["score"], r["base_score"]) for r in found.collect()}
    for i in range(5):
        assert score[i][0] > score[i][1] + 100 and score[i][0] > score[10 + i][0] + 100


def test_context_probabilities_add_up_to_one():
    random_numbers = np.random.default_rng(4)
    cells = random_numbers.integers(0, 5, (language_model.SLOTS, 32))
    number = random_numbers.integers(1, 50, (32, 32))
    share = lambda counts: np.log(counts / counts.sum(axis=-1, keepdims=True)).astype(np.float32)
    strength = tuple(random_numbers.random((n, 12)).astype(np.float32) for n in (5, 4))
    model = language_model.ContextModel(language_model._weights(cells), language_model._level(cells.sum(axis=1)),
                                        share(number.sum(axis=0)), share(number.T), strength)
    before = random_numbers.integers(0, 2 ** 63, 2, dtype=np.uint64)
    logs = [model.logs(np.append(before, np.uint64(leaf))) for leaf in range(1024)]
    assert np.exp([classes[2] + parts[2] for classes, parts in logs]).sum() == pytest.approx(1, abs=1e-4)


def test_language_identification(spark, small_dir, nothing):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    profiles = language_id.learn_profiles(docs.where("doc_id % 3 != 0"))
    found = language_id.identify(docs.where("doc_id % 3 = 0"), profiles).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r["lang_pred"] == r["lang"] for r in found) >= 0.97 * len(found) and all(0 <= r["score"] <= 1 for r in found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 ?!"), (4, "the")], "doc_id long, text string")
    assert [r["lang_pred"] == "und" for r in language_id.identify(odd, profiles).orderBy("doc_id").collect()] == [True, True, True, False]
    assert language_id.identify(odd, language_id.learn_profiles(nothing)).where("lang_pred != 'und'").count() == 0


def test_unlabelled_documents_stay(spark):
    docs = spark.createDataFrame([(1, "Some words.", None), (2, None, None), (3, "12 ?!", None), (4, "слово", None)], "doc_id long, text string, lang string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()) == [1, 4]


def test_benchmark_leaks(spark, nothing):
    item = "The quick brown fox jumps over the lazy dog while seven wizards quietly box up their jugs of liquor."
    changed = item.replace("quick", "quikc").replace("seven", "sven")
    rows = [(1, "Before. " + item.upper().replace(" ", "\n") + " After."), (2, "x " + changed), (3, item[:60]), (4, None), (5, ""), (6, "ab" * 50_000 + item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    for chars in (4_000_000, 50):
        found = {(r["doc_id"], r["item_id"]): r["edits"] for r in benchmark.leaked_items(docs, items, block_chars=chars).collect()}
        assert found == {(1, 7): 0, (2, 7): 3, (6, 7): 0}
    assert benchmark.leaked_items(nothing, items).count() == benchmark.leaked_items(docs, items.limit(0)).count() == 0


@pytest.mark.parametrize("length,percent", [(20, 5), (31, 5), (40, 5), (47, 5), (60, 5), (63, 5), (100, 5), (12, 10), (30, 10), (30, 20)])
def test_short_benchmark_items_have_the_whole_budget(length, percent):
    item = "which of these seven rivers flows north past the old harbour town and then meets its widest lake before winter"[:length].rstrip()
    item += "?" * (length - len(item))
    most = length * percent // 100
    change = lambda n: "".join("#" if i in {length * (2 * k + 1) // (2 * n) for k in range(n)} else c for i, c in enumerate(item))
    rows = [(1, item, 1), (2, "so: " + change(most), 2), (3, change(most + 1) + " so", 3)]
    index = benchmark.PieceIndex([(7, item)], percent)
    batch = pa.RecordBatch.from_pydict({"id": [r[0] for r in rows], "text": [r[1] for r in rows], "n": [len(r[1]) for r in rows]})
    found = [r for out in benchmark._search([batch], index) for r in out.to_pylist()]
    assert {r["doc_id"]: r["edits"] for r in found} == {1: 0, 2: most}


def test_bit_parallel_distance():
    chance = random.Random(1)
    for _ in range(200):
        a, b = ("".join(chance.choices("abc", k=chance.randint(1, 12))) for _ in "ab")
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            old, row[0] = row[:], i
            for j, y in enumerate(b, 1):
                row[j] = min(old[j - 1] + (x != y), old[j] + 1, row[j - 1] + 1)
        assert benchmark.edit_distance_within(a, b, 12) == min(row)


def test_main_text():
    page = """<html><head><title>No</title><script>var a = "</p>";</script></head><body><header><h2>Site</h2></header>
    <nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies.</div><article><header><h1>A&nbsp;title</h1></header>
    <p>Salt &amp;amp; pepper are the two things that you will find on nearly every table in the whole of the country, as it was.<br>Yes
    <div class=ad>Buy this now</div><p>Short.<!-- gone --><ul><li><a href=x>See also this</a></li></ul><p>End of it.</article>
    <section id="comments"><p>I think that it is the best of all the articles that I have read in this place for a year.</p></section>
    <form><label>Mail</label></form><footer>&copy; Site</footer>"""
    assert html.main_text(page) == ("A title Salt &amp; pepper are the two things that you will find on nearly every table in the whole of the "
                                    "country, as it was. Yes Short. End of it.")
    assert [html.main_text(p) for p in (None, "", "<p", "<nav>x</nav>", "<!--")] == [""] * 5


def test_names_of_elements_do_not_hide_the_main_text():
    text = "It was the best of all the days that they had in the north, and the rain was not to come for a week or more."
    whole = " ".join([text] * 6)
    for name in ("content has-sidebar", "side", "page-with-menu", "search widget"):
        assert html.main_text(f'<body><div class="{name}"><article><p>{text}</article></div>') == text
        assert html.main_text(f'<body><div class="{name}"><div id=nav><p>{whole}</div></div>') == whole
    page = f"""<article><div class="entry-header"><h1>Title</h1></div><p>{text}<section id="side-effects"><h2 id="related-work">Related</h2><p>{text}</section>
    <div class="site-sidebar left"><p>{text}</div><div class='related-posts'><article><p>{text}</article></div><div id=comments-area><p>{whole}</div></article>"""
    assert html.main_text(page) == f"Title {text} Related {text}"


def test_pages_give_one_row_each(spark):
    rows = [(1, "u", None), (1, "u", None), (None, None, "<article><p>Hé</article>")]
    found = html.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r["text"], r["n_chars"]) for r in found) == [("", 0), ("", 0), ("Hé", 2)]


def test_secrets(spark, nothing):
    chance = random.Random(9)
    key = lambda: "".join(chance.choices("0123456789abcdef", k=40))
    secret = {i: key() for i in range(60)}
    rows = [(i, f'some words then token = "{k}" and more') for i, k in secret.items()]
    rows += [(100 + i, f"the order number is {chance.randrange(10**15, 10**16)} as agreed") for i in range(60)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("probability", F.lit("clash"))
    found = secrets.find_secrets(docs)
    assert {r["doc_id"] for r in found.where("is_secret").collect()} == set(secret)
    masked = {r["doc_id"]: r["text"] for r in secrets.mask_secrets(docs, found).collect()}
    assert masked[3] == 'some words then token = "[SECRET]" and more' and masked[900] is None and masked[130] == dict(rows)[130]
    assert secrets.find_secrets(nothing).count() == 0


def test_rare_secrets_are_learned_from(spark):
    chance = random.Random(2)
    rows = [(i, f"the order number is {chance.randrange(10**15, 10**16)} as agreed") for i in range(3000)]
    rows += [(5000 + i, f'token = "{chance.randbytes(20).hex()}"') for i in range(3)]  # made up for the test
    found = secrets.candidates(spark.createDataFrame(rows, "doc_id long, text string"))
    scored = secrets.classify(found, found.withColumn("label", secrets.rule_label()), sample_rows=20)
    assert {r["doc_id"] for r in scored.where("probability >= 0.5").collect()} == {5000, 5001, 5002}


def test_assigned_secrets_of_any_form(spark):
    # All credentials are made up for the test.
    values = ['password = "Tr0ub4dor&3"', "API_KEY=qwhfkzmvbxplrtyd", "pwd: hunter2!", "{'auth_token': 'ab.cd-12:ef'}", 'passphrase = "correct horse battery"']
    hidden = ['password = "[SECRET]"', "API_KEY=[SECRET]", "pwd: [SECRET]", "{'auth_token': '[SECRET]'}", 'passphrase = "[SECRET]"']
    plain = ["The secret: be patient with the horse", "token = get_token(request)", "password: required", "author: Jane7", "the correct horse is hunter2!"]
    rows = [(10 * k + i, t) for k in range(20) for i, t in enumerate(values + plain)] + [(900, 'horse pwd="horse" horse')]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    masked = {r["doc_id"]: r["text"] for r in secrets.mask_secrets(docs, secrets.find_secrets(docs)).collect()}
    assert [masked[i] for i in range(10)] == hidden + plain and masked[900] == 'horse pwd="[SECRET]" horse'


def test_only_texts_that_may_hold_a_secret_are_moved(spark):
    rows = [(i, "pwd: hunter2!" if i % 50 == 0 else f"text {i}") for i in range(1000)] + [(None, "pwd: hunter2!"), (50, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4).withColumn("part", F.spark_partition_id()).localCheckpoint()
    found = spark.createDataFrame([(i, "hunter2!", "pwd: ", i % 50 == 0) for i in range(0, 1000, 10)], "doc_id long, value string, before string, is_secret boolean")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if there were many secrets
    try:
        masked = secrets.mask_secrets(docs, found).withColumn("now", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    hidden = [(i, t and t.replace("hunter2!", "[SECRET]") if i is not None else t) for i, t in rows]
    assert Counter((r["doc_id"], r["text"]) for r in masked) == Counter(hidden)
    assert sum(r["part"] != r["now"] for r in masked) < 50


def test_nearest_vectors(spark):
    random_rows = np.random.default_rng(4).normal(size=(1500, 8))
    random_rows[200:500] = random_rows[0]
    rows = [(i, v.tolist()) for i, v in enumerate(random_rows)]
    odd = [(5000, None), (5010, [0.0] * 8), (5020, [float("nan")] * 8), (5030, [None] * 8), (5040, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, F.col("vec_id") % 10 == 0).toPandas()
    good = 0
    for query, mine in found.groupby("query_id"):
        far = np.sqrt(((random_rows - random_rows[query]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(1500), far)) if i != query][:10]
        mine = mine.sort_values("rank")
        assert len(mine) == 10 and np.allclose(mine["score"], far[mine["vec_id"]]) and mine["score"].is_monotonic_increasing
        good += len(set(order) & set(mine["vec_id"]))
    assert set(found["query_id"]) == set(range(0, 1500, 10)) and good >= 0.9 * 1500
    few = neighbours.nearest(vectors.where("vec_id < 3 or vec_id >= 5000"), F.col("vec_id") == 0)
    assert [r["rank"] for r in few.orderBy("rank").collect()] == [1, 2]
    assert neighbours.nearest(vectors.where("vec_id >= 5000 and vec_id < 5040"), F.lit(True)).count() == 0


def test_digest_of_kept_words(docs):
    out = repeats.remove_repeats(docs.where("doc_id = 103")).select(F.sha2("text", 256)).first()[0]
    assert out == hashlib.sha256(b"one").hexdigest()


def test_main_text_in_languages_without_known_function_words():
    texts = {
        "ru": "Река начинается высоко в горах и течёт через широкую долину. Весной вода поднимается и заливает луга, поэтому дома построены на холмах.",
        "pl": "Rzeka zaczyna się wysoko w górach i płynie przez szeroką dolinę. Wiosną woda podnosi się i zalewa łąki, dlatego domy stoją na wzgórzach.",
        "tr": "Nehir yüksek dağlarda başlar ve geniş bir vadiden geçer. İlkbaharda sular yükselir ve çayırları basar, bu yüzden evler tepelere kurulmuştur.",
        "zh": "这条河发源于高山，流经一个宽阔的山谷。春天河水上涨，淹没草地，所以房屋都建在山丘上。每年夏天，人们沿着河岸收割干草，然后运到村里。",
    }
    for text in texts.values():
        page = f'<body><nav><a href="/">X</a></nav><div><h1>Título</h1><p>{text}</p></div><div class="sidebar"><p>{text}</p></div></body>'
        assert html.main_text(page) == f"Título {text}"


def test_sidebar_stays_out_however_deep_the_text_lies():
    text = "This is the long text that the page is about, and it is found in the middle of many elements with names of no meaning. " * 5
    page = '<div class="widget">' * 12 + f"<article><p>{text}</p></article>" + "</div>" * 12 + '<div class="sidebar"><p>This is what stands beside it and is not a part of the text.</p></div>'
    assert html.main_text(page) == text.strip()


def test_every_training_text_takes_part_in_the_fit(spark, monkeypatch):
    chance = random.Random(6)
    rows = [(i, " ".join(chance.choices(["red", "green", "blue", "grey", "black"], k=9))) for i in range(3000)]
    read, fit = spark.sparkContext.accumulator(0), language_model._curves

    def counted(batches, *given):
        def count():
            for batch in batches:
                read.add(batch.num_rows)
                yield batch
        return fit(count(), *given)

    monkeypatch.setattr(language_model, "_curves", counted)
    language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 100)
    assert read.value == 2900
