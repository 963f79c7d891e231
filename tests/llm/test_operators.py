"""Operators on small rows against brute-force versions; all texts and identifiers are made up."""

import os
import re
import zlib

import numpy as np
import pytest
import xxhash

from pyspark.sql import functions as F

from transitlens.llm import (byte_bpe, html_text, language, packing, pii, rare_features, simhash, token_counts,
                             toxicity, vector_groups)

LONG = "river stone light 42 " * 3000
TEXTS = [None, "", "  ", "a  b\n \n c   ", "it's 10  o'clock <|endoftext|>x", "aaaaaaaa" * 9, "é ́ß 日本語 😀😀 end ",
         "same text here again", "same text here again", LONG]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string") \
        .withColumn("length", F.lit("a clashing name")).repartition(3)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_byte_tokens_equal_the_library_and_round_trip(docs):
    import tiktoken

    ranks = tokenizer("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.read_ranks(ranks),
                                special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row["doc_id"]] or ""
        assert row["ids"] == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


def test_token_counts_equal_the_library(docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    for row in token_counts.count_tokens(docs, tokenizer("word_bpe_49k.json"), batch_bytes=50).collect():
        assert row["n_tokens"] == len(library.encode(TEXTS[row["doc_id"]] or "", add_special_tokens=False).ids)


def test_packing_keeps_every_token_once_without_gaps(docs):
    pieces = packing.cut_documents(docs, tokenizer("byte_bpe_50k.json"), size=64).cache()
    rows = packing.pack(pieces, ["doc_id", "start"], size=64).collect()
    assert sum(r["length"] for r in rows) == pieces.groupBy().sum("length").first()[0]
    ends = {}
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == ends.get(row["sequence_id"], 0)
        ends[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(ends.values()) <= 64
    assert packing.pack(pieces.limit(0), ["doc_id", "start"], size=64).count() == 0


def test_packed_ids_equal_the_library(docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    pieces = packing.cut_documents(docs, tokenizer("byte_bpe_50k.json"), size=64).orderBy("start").collect()
    for at, text in enumerate(TEXTS):
        own = [p for p in pieces if p["doc_id"] == at]
        ids = np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        assert [p["start"] for p in own] == list(range(0, len(ids), 64))
        assert {p["doc_tokens"] for p in own} == {len(ids)}
        assert [p["length"] for p in own] == [len(p["ids"]) // 4 for p in own]


def test_placement_covers_the_histogram():
    draw = np.random.default_rng(1)
    histogram = {int(k): int(v) for k, v in enumerate(draw.integers(0, 40, 100)) if k and v}
    filled = {}
    for length, _, count, first, offset in packing.place_lengths(histogram, 100):
        for sequence in range(first, first + count):
            assert filled.get(sequence, 0) == offset
            filled[sequence] = offset + length
    assert sum(filled.values()) == sum(k * v for k, v in histogram.items())
    assert max(filled.values()) <= 100 and sum(filled.values()) > 95 * len(filled)


def test_fingerprints_by_definition(docs):
    def brute(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    for row in simhash.add_fingerprints(docs).collect():
        assert row["fingerprint"] % (1 << 64) == brute(TEXTS[row["doc_id"]])


@pytest.mark.parametrize("node_rows", [5, 16384])
def test_fingerprint_groups_equal_brute_force(spark, node_rows):
    draw = np.random.default_rng(3)
    values = draw.integers(0, 1 << 63, 60, dtype=np.uint64).tolist()
    for _ in range(150):
        value = values[int(draw.integers(0, len(values)))]
        for bit in draw.choice(64, int(draw.integers(0, 7)), replace=False).tolist():
            value ^= 1 << bit
        values.append(value)
    label = list(range(len(values)))
    for i, a in enumerate(values):
        for j, b in enumerate(values):
            if (a ^ b).bit_count() <= 4 and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    prints = spark.createDataFrame([(i, v - (1 << 64) if v >> 63 else v) for i, v in enumerate(values)],
                                   "doc_id long, fingerprint long").cache()
    if node_rows == 5:
        edges = simhash.link_fingerprints(prints, node_rows=5)
        assert edges.where("a = b").count() == 0 and edges.count() > 0
    found = {r["doc_id"]: r["first"]["doc_id"] for r in simhash.group_near_duplicates(prints, ["doc_id"]).collect()}
    assert found == dict(enumerate(label))


def test_one_copy_stays(docs):
    doubled = docs.unionByName(docs)
    kept = simhash.drop_near_duplicates(doubled)
    assert kept.columns == docs.columns
    # null, empty and blank texts are one group; so are the two equal texts
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 3, 4, 5, 6, 7, 9]


def test_edited_copies_are_alike_and_others_are_not():
    draw = np.random.default_rng(2)
    one, other = (" ".join("".join(map(chr, draw.integers(97, 122, 6))) for _ in range(400)) for _ in range(2))
    a, b, c, empty, again = rare_features.digests([one, one[:1400] + other[:1400], other, "", one])
    assert (a == again).all() and rare_features.likeness(a, again) == 1
    assert 0.3 < rare_features.likeness(a, b) < 0.8 and rare_features.likeness(a, c) < 0.1
    assert rare_features.likeness(empty, empty) == 1 and rare_features.likeness(a, empty) == 0


def test_next_document_wraps_around(docs):
    rows = {r["doc_id"]: r for r in rare_features.compare_with_next(docs).collect()}
    assert sorted(rows) == list(range(len(TEXTS)))
    assert rows[7]["near_next"] == 1 and rows[9]["n_chars"] == len(LONG)
    assert rare_features.compare_with_next(docs.limit(0)).count() == 0


def test_network_gradient_is_numerically_right():
    network = language.ByteNetwork(["a", "b"], hidden=3)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    data, labels = np.array([[97, 98], [98, 99], [99, 97]], np.uint8), np.array([0, 1])
    _, slopes = network.gradients(data, labels)
    for name, weight in network.weights.items():
        at = (97, 1) if name.endswith("_in") else (1,) * weight.ndim
        losses = []
        for step in (1e-3, -2e-3):
            weight[at] += step
            losses.append(network.gradients(data, labels)[0])
        weight[at] += 1e-3
        assert abs((losses[0] - losses[1]) / 2e-3 - slopes[name][at]) < 1e-4


def test_languages_held_out(spark):
    draw = np.random.default_rng(4)
    words = {"en": ["the", "with", "this", "which"], "de": ["der", "nicht", "und", "schön"]}
    rows = [(i, lang, " ".join(draw.choice(words[lang], 30))) for i in range(80) for lang in words]
    docs = spark.createDataFrame([*rows, (99, None, None), (98, None, "12 !")], "doc_id int, lang string, text string")
    network = language.fit(docs.where("doc_id < 50"), F.xxhash64("doc_id", "lang"))
    found = language.predict(docs.where("doc_id >= 50"), network).collect()
    assert all(r["lang_pred"] == (r["lang"] or "und") and 0 <= r["score"] <= 1 for r in found)


def test_vector_links_equal_brute_force(spark):
    draw = np.random.default_rng(6)
    base = draw.normal(size=(150, 24))
    data = np.concatenate([base, base[:60] + draw.normal(scale=0.25, size=(60, 24)), base[:1].repeat(20, 0)])
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24),
                                                          (903, [1.0, 2.0])]
    found = {r["id"]: r["n_links"] for r in vector_groups.link_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    assert found == {i: n for i, n in enumerate(links.tolist()) if n}


def test_no_link_across_cell_borders_is_lost(spark):
    """Made-up vectors that span few dimensions, in pairs just above the least cosine."""
    draw = np.random.default_rng(12)
    one, other = draw.normal(size=(2, 3000, 8))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (other * one).sum(1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    data = np.concatenate([one, 0.905 * one + (1 - 0.905 ** 2) ** 0.5 * other])
    found = {r["id"]: r["n_links"] for r in vector_groups.link_vectors(
        spark.createDataFrame(list(enumerate(data.tolist())), "vec_id long, embedding array<double>")).collect()}
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    assert found == {i: n for i, n in enumerate(((unit @ unit.T >= 0.9).sum(1) - 1).tolist()) if n}


def test_components_follow_every_link(spark):
    """Made-up chains of vectors, whose middle link joins two pairs of smaller ids."""
    chain = {1: 0, 3: 20, 4: 40, 2: 60}
    rows = [(i, [float(np.cos(np.radians(d))), float(np.sin(np.radians(d)))]) for i, d in chain.items()]
    found = vector_groups.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r["id"]: (r["n_links"], r["component"]) for r in found} == {1: (1, 1), 3: (2, 1), 4: (2, 1), 2: (1, 1)}

    # random vectors against plain search
    draw = np.random.default_rng(3)
    data = draw.normal(size=(400, 6))
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    label = np.arange(len(data))
    for _ in label:
        label = np.array([label[row].min() for row in linked])
    found = vector_groups.link_vectors(
        spark.createDataFrame(list(enumerate(data.tolist())), "vec_id long, embedding array<double>")).collect()
    assert {r["id"]: r["component"] for r in found} == {
        i: c for i, c in enumerate(label.tolist()) if linked[i].sum() > 1}


def test_a_cosine_of_exactly_the_least_links():
    rows = np.array([[9.0, 3, 3, 1], [9, 1, 3, 3], [8.99, 3, 3, 1]])
    axis = np.array([[1.0, 0, 0, 0], [7, 0, 0, 0]])
    assert vector_groups.alike(rows, axis, 0.9).tolist() == [[True, True], [True, True], [False, False]]


def test_article_text():
    page = ('<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><a href="/">Home</a></nav>'
            '<div class="ad">Buy</div><article><h1>A &amp; B</h1><p>one\n <b>two</b><p>3 < 4</p>'
            '<div class="comments"><p>first!</p></div></article><footer>&copy; x')
    assert html_text.main_text(page) == "A & B\none two\n3 < 4"
    assert html_text.main_text("") == ""


def test_host_template_without_telling_names(spark):
    page = '<body><div id="q"><a href="/">Home</a></div><div id="r">Story {0} about {1}</div><div id="s">Always this</div>'
    rows = [(i, "https://host.example/x", page.format(i, i * i)) for i in range(8)] + [(99, None, None)]
    found = html_text.extract(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {i: f"Story {i} about {i * i}" for i in range(8)} | {99: ""}


def test_names_of_text_elements_drop_nothing():
    page = ('<article><h2 class="article-header">Title</h2><p class="share-price">Shares rose.</p><p>Text.</p>'
            '<div class="share-price">9 %</div><div class="share-buttons">Send</div></article>')
    assert html_text.main_text(page) == "Title\nShares rose.\nText.\n9 %"


def test_template_alone_finds_the_article(spark):
    """Made-up pages whose names say nothing: menus, a changing line beside the article, and its paragraphs."""
    def page(i):
        story = "".join(f"<p>Part {k} of story {i} about {i * k}</p>" for k in range(3 + i % 3))
        return (f'<body><div class="a"><ul>{"".join(f"<li><a href=/{k}>Go {k}</a>" for k in range(4 + i % 2))}</ul></div>'
                f'<div class="b">Buy {i}</div><div class="c"><h1>Story {i}</h1>{story}</div><div class="d">All rights</div>')

    rows = [(i, "https://plain.example/x", page(i)) for i in range(9)]
    found = html_text.extract(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r["page_id"]: r["text"].split("\n") for r in found} == {
        i: [f"Story {i}", *(f"Part {k} of story {i} about {i * k}" for k in range(3 + i % 3))] for i in range(9)}


def test_host_template_in_articles_and_copies(spark):
    """Made-up pages: a line that every article repeats goes, and copies of one page keep their text."""
    article = '<body><script>id={0}</script><article><h1>Title {0}</h1><p>Story {0} about {1}</p><div>Write to us</div></article>'
    copy = '<body><script>id={0}</script><div>The only story</div><div><a href="/{0}">Next {0}</a></div>'
    rows = [(i, "https://one.example/x", article.format(i, i * i)) for i in range(8)] \
        + [(i, "https://two.example/x", copy.format(i)) for i in range(10, 18)]
    found = html_text.extract(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    texts = {r["page_id"]: r["text"].split("\n") for r in found}
    assert all(texts[i] == [f"Title {i}", f"Story {i} about {i * i}"] for i in range(8))
    assert all(texts[i][0] == "The only story" for i in range(10, 18))


def test_toxicity_finds_misspellings_and_spares_quotations():
    draw = np.random.default_rng(8)
    plain = [" ".join(f"w{x}" for x in draw.integers(0, 300, 40)) for _ in range(300)]
    lexicon = toxicity.learn([t.replace(" ", " nastyword ", 1) for t in plain[:100]], plain[100:])
    assert "nastyword" in lexicon.terms
    assert lexicon.score("you nastyword") > 0.9 and lexicon.score("you nastiword") >= 0.3
    assert lexicon.score('they wrote "nastyword" there') < lexicon.score("you nastyword")
    assert lexicon.score("") == lexicon.score("a clean text") < 0.05


def test_quoted_insults_are_learned_and_spared():
    """Made-up texts: some clean ones quote the insult that toxic ones use."""
    draw = np.random.default_rng(9)
    plain = [" ".join(f"w{x}" for x in draw.integers(0, 300, 40)) for _ in range(300)]
    quoting = [t.replace(" ", ' "nastyword" ', 1) for t in plain[100:110]]
    for clean in (plain[100:], quoting + plain[110:]):
        lexicon = toxicity.learn([t.replace(" ", " nastyword ", 1) for t in plain[:100]], clean)
        assert lexicon.score("you nastyword") > 0.9 and lexicon.score('"hello" you nastyword "bye"') > 0.9
        assert lexicon.score('they wrote "nastyword" there') < 0.3


def test_personal_data_by_rules_and_contexts(spark):
    seeds = [f"call box {i}: reach +1 (375) 555-43{i}9 today" for i in range(10, 20)]
    texts = [*seeds, "call box 7: reach 375-555-4400 today", "a@b.co 10.0.0.300 10.0.0.1 😀 4111 1111 1111 1111",
             None, "a." * 20000 + "x@" + "a." * 20000 + "b", "no data"]
    rows = pii.find(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")) \
        .withColumn("clean", pii.redact(F.col("text"), F.col("spans"))).collect()
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in rows}
    assert found[10] == [("phone", 18, 30)]
    assert found[11] == [("email", 0, 6), ("ip", 18, 26), ("card", 29, 48)]
    assert found[12] == found[14] == [] and found[13] == [("email", 0, len(texts[13]))]
    assert next(r["clean"] for r in rows if r["doc_id"] == 11) == "<email> 10.0.0.300 <ip> 😀 <card>"


def test_columns_with_clashing_names_do_no_harm(spark):
    """Extra columns named like results are replaced, those named like working columns stay."""
    from transitlens.llm.names import unused

    base = spark.createDataFrame([(1, "write to a@b.co"), (2, None), (3, "write to a@b.co")], "doc_id long, text string")

    def clashing(*names):
        return base.select("*", *(F.lit("own").alias(n) for n in names))

    assert unused(clashing("rank", "rank_"), "rank", "place", "place") == ["rank__", "place", "place_"]
    found = pii.find(clashing("text_key", "learned", "spans", "rule_spans", "key", "value")).collect()
    assert sorted((r["doc_id"], len(r["spans"]), r["text_key"], r["learned"], r["key"]) for r in found) == [
        (1, 1, "own", "own", "own"), (2, 0, "own", "own", "own"), (3, 1, "own", "own", "own")]
    kept = simhash.drop_near_duplicates(clashing("row_key", "fingerprint", "first", "count"))
    assert sorted((r["doc_id"], r["row_key"], r["fingerprint"], r["count"]) for r in kept.collect()) == [
        (1, "own", "own", "own"), (2, "own", "own", "own")]
    ranks = tokenizer("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode(clashing("ids", "decoded", "words"), ranks, decoded_column="decoded").collect()
    assert {r["doc_id"]: bytes(r["decoded"]) for r in encoded} == {1: b"write to a@b.co", 2: b"", 3: b"write to a@b.co"}
    counted = token_counts.count_tokens(clashing("n_tokens"), tokenizer("word_bpe_49k.json")).collect()
    assert all((r["n_tokens"] == 0) == (r["text"] is None) for r in counted)
    lexicon = toxicity.learn([], [])
    assert all(r["toxicity"] < 0.05 for r in toxicity.add_scores(clashing("toxicity"), lexicon).collect())
    languages = language.predict(clashing("lang_pred", "score"), language.ByteNetwork(["a"])).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in languages} == {1: "a", 2: "und", 3: "a"}
    names = ["share", "first_rank", "rank", "places", "place", "offset"]
    packed = packing.pack(clashing(*names).withColumn("length", F.lit(5).cast("long")), ["doc_id"]).collect()
    assert sorted(r["offset"] for r in packed) == [0, 5, 10] and all(r["rank"] == r["place"] == "own" for r in packed)
    pages = clashing("page_host", "page_article", "page_slots", "url", "host").withColumn("html", F.lit("<p>x</p>"))
    assert {(r["text"], r["page_host"], r["page_slots"]) for r in html_text.extract(pages).collect()} == {("x", "own", "own")}


def test_found_numbers_lead_to_others(spark):
    """Made-up numbers: seeds give away one context, values found there another one."""
    texts = [f"phone +1 375 555 4{i} now" for i in range(100, 220)]
    texts += [f"phone 030 555 12{i} or" for i in range(10, 20)] + [f"dial 030 555 12{i} or" for i in range(10, 20)]
    texts += ["dial (030) 555 9999, please", "phone 030-555-1234 now", "it took 120 300 450 days", "mail joe(at)example.org now"]
    texts += [f"mail a{i}@example.org now" for i in range(5)]
    found = pii.find(spark.createDataFrame([(t,) for t in texts], "text string")) \
        .select("text", F.transform("spans", lambda s: s["value"]).alias("values")).collect()
    values = {r["text"]: r["values"] for r in found}
    assert values["phone 030 555 1210 or"] == values["dial 030 555 1210 or"] == ["030 555 1210"]
    assert values["dial (030) 555 9999, please"] == ["(030) 555 9999"] and values["phone 030-555-1234 now"] == ["030-555-1234"]
    assert values["it took 120 300 450 days"] == [] and values["mail joe(at)example.org now"] == ["joe(at)example.org"]


def test_places_of_many_finds_in_a_long_text(spark):
    """Made-up addresses, enough of them to fill several blocks and chunks."""
    text = "".join(f"é{i} u{i}@example.org 😀 10.0.{i % 256}.{i % 300}, " for i in range(900))
    row = pii.find(spark.createDataFrame([(text,)], "text string")) \
        .withColumn("clean", pii.redact(F.col("text"), F.col("rule_spans"))).first()
    want = sorted([(m.start(), "email", m.end()) for m in re.finditer(r"u\d+@example\.org", text)]
                  + [(m.start(), "ip", m.end()) for m in re.finditer(r"\d+\.\d+\.\d+\.\d+", text) if int(m[0].split(".")[3]) < 256])
    assert [(s["start"], s["kind"], s["end"]) for s in row["rule_spans"]] == want
    clean = text
    for start, kind, end in reversed(want):
        clean = f"{clean[:start]}<{kind}>{clean[end:]}"
    assert row["clean"] == clean


def test_training_rows_hold_out_a_quarter(docs):
    from transitlens.llm.queries import training_rows

    for row in docs.select("doc_id", training_rows().alias("known")).collect():
        assert row["known"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 != 2)
