"""The training-data operators against brute-force versions, round trips and held-out texts.

All documents, pages and vectors here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from cargolens.llm import (
    context_tree,
    language_cnn,
    line_cleaning,
    packing,
    projection_dedup,
    simhash,
    site_templates,
    source_mix,
    tokens,
    training_order,
    url_rules,
)
from cargolens.llm.words import split_words

DOC = "doc_id long, text string, lang string, source string, n_chars int"
SYLLABLES = {"en": "the ing tion and er th on st".split(), "fr": "eau oui ré que ment oi é la".split()}


def prose(rng: random.Random, words: int, lang: str = "en") -> str:
    made = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words)]
    return " ".join(w + "." * (k % 9 == 8) for k, w in enumerate(made)) + "."


@pytest.fixture(scope="module")
def docs(spark):
    """Prose in two languages with copies, near copies, repeated rows, nulls, blanks and one long text."""
    rng = random.Random(5)
    texts = [prose(rng, rng.randint(20, 200), lang) for _ in range(30) for lang in ("en", "fr")]
    texts += [texts[0], texts[0] + " Added.", texts[2].upper(), None, None, "", " \n\t ", "one", "one two three", prose(rng, 6000)]
    rows = [(k, t, ("en", "fr")[k % 2] if k < 60 else None, f"s{k % 4}" if k % 7 else None, len(t or "")) for k, t in enumerate(texts)]
    df = spark.createDataFrame(rows + rows[-1:], DOC)
    return df.withColumn("kept", F.lit("clash")).withColumn("size", F.lit("clash")).withColumn("key", F.lit(1))


def rows_of(df, key: str = "doc_id") -> dict:
    return {r[key]: r for r in df.collect()}


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_line_cleaning_measures_like_brute_force(docs):
    found = rows_of(line_cleaning.clean_lines(docs))
    for doc, row in rows_of(docs).items():
        got, w = found[doc], words(row["text"])
        grams = Counter(tuple(w[k : k + 8]) for k in range(len(w) - 7))
        covered = {k + j for k in range(len(w) - 7) if grams[tuple(w[k : k + 8])] > 1 for j in range(8)}
        assert (got["n_words"], got["word_chars"], got["n_repeat_words"]) == (len(w), sum(map(len, w)), len(covered))
        assert got["base_failed"] == (len(w) < 20 or 100 * len(covered) > 30 * len(w))


def test_line_cleaning_drops_lines_then_documents():
    good = "The committee met again on Monday to settle the open questions of the budget."
    menu = "Home | News | Sport | Weather | Contact | About"
    cleaned, lost, repeats = line_cleaning.clean_text("\n".join([menu, good, good, "All rights reserved."]))
    assert cleaned == f"{good}\n{good}" and lost == len(words(menu)) + 3 and repeats == 1
    assert line_cleaning.line_fault("BUY!! NOW!! CHEAP!! WATCHES!!", 4) == "punctuation"


def test_lines_lose_only_their_boilerplate_sentences():
    good = "The committee met again on Monday to settle the open questions of the budget."
    assert line_cleaning.clean_text(f"{good} {good} See our privacy policy. {good}") == (f"{good} {good} {good}", 4, 0)
    endless = "and so it went on " * 20 + "under the terms and conditions of the time"
    assert line_cleaning.clean_text(endless) == (endless, 0, 0)
    assert line_cleaning.clean_text("© Example Ltd. All rights reserved.") == ("", 6, 0)
    assert line_cleaning.clean_text(f"{good} See our privacy policy.") == (good, 4, 0)
    licence = "This text is licensed under the terms of use and the privacy policy of the publisher, " * 4 + "always."
    assert line_cleaning.clean_text(f"{good} {licence} {good}") == (f"{good} {good}", len(words(licence)), 0)


def fingerprint(text: str | None) -> int:
    w = words((text or "").lower())
    hashes = [xxhash.xxh64_intdigest(" ".join(w[k : k + 4]), 42) for k in range(max(1, len(w) - 3))] if w else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes: list, linked) -> dict:
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if low[b] < low[a] and linked(a, b):
                    low[a], changed = low[b], True
    return low


def test_simhash_components_match_brute_force(docs):
    ascii_docs = docs.where("lang is null or lang = 'en'")
    prints = {d: fingerprint(r["text"]) for d, r in rows_of(ascii_docs).items()}
    expected = components(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    found = rows_of(simhash.near_duplicates(ascii_docs))
    assert {d: r["simhash"] % (1 << 64) for d, r in found.items()} == prints
    assert {d: r["component_id"] for d, r in found.items()} == expected


@pytest.mark.parametrize("believed", [100, 10**7, 10**11])
def test_every_choice_of_thresholds_finds_all_neighbours(spark, believed, monkeypatch):
    rng = random.Random(believed)
    centres = [rng.getrandbits(64) for _ in range(60)]
    near = [c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))) for c in centres]
    values = sorted({v - (1 << 64) if v >> 63 else v for v in centres + near})
    plan = simhash.choose_thresholds(believed, np.full((64, 64), believed / 4) + np.eye(64) * believed / 4)
    assert sum(t + 1 for _, t in plan) == 5
    monkeypatch.setattr(simhash, "choose_thresholds", lambda *_: plan)
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 3)
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "simhash long"))
    found = {r["node"]: r["component"] for r in simhash.connected_components(links).collect()}
    signed = [(a - (1 << 64) if a >> 63 else a, b - (1 << 64) if b >> 63 else b) for a, b in zip(centres, near)]
    assert all(found[a] == found[b] for a, b in signed)


def test_mix_meets_targets_and_repeats(docs):
    first, again = source_mix.mix_sources(docs).collect(), source_mix.mix_sources(docs.repartition(3)).collect()
    assert sorted(map(str, first)) == sorted(map(str, again))
    by_doc = rows_of(docs)
    taken, sizes, largest, target = Counter(), Counter(), Counter(), {}
    for row in first:
        source = by_doc[row["doc_id"]]["source"]
        assert row["size"] == len(words(by_doc[row["doc_id"]]["text"])) and 0 <= row["copies"] <= 2
        taken[source] += row["copies"] * row["size"]
        sizes[source] += row["size"]
        largest[source] = max(largest[source], row["size"])
        target[source] = row["target"]
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, due in target.items():
        assert due <= 2 * sizes[source] + 1e-6 and abs(taken[source] - due) <= largest[source] / 2


def test_sources_are_sampled_alike_beside_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "GROUP_ROWS", 50)
    rng = random.Random(2)
    small = [(k, "small", rng.randint(500, 900)) for k in range(40)]
    mixes = []
    for others in (45, 400):
        rows = small + [(1000 + k, "large", rng.randint(1, 90)) for k in range(others)]
        sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
        targets = sized.groupBy("source").agg(F.count("*").alias("docs"), F.sum("size").alias("source_size"))
        targets = targets.selectExpr("source", "ascii(source) as source_id", "docs", "source_size", "source_size * 0.4 as target")
        found = source_mix.sample_copies(sized, targets).collect()
        assert len(found) == len(rows)
        mixes.append({r["doc_id"]: r["copies"] for r in found if r["doc_id"] < 1000})
    taken = sum(size * mixes[0][k] for k, _, size in small)
    assert mixes[0] == mixes[1] and abs(taken / sum(s[2] for s in small) - 0.4) < 0.005


def test_balanced_sampling_keeps_both_totals():
    rng = np.random.default_rng(1)
    sizes, shares = rng.integers(1, 500, 400), np.full(400, 0.3)
    moved = source_mix.balance(sizes, shares, rng)
    assert ((moved > 0) & (moved < 1)).sum() <= 2
    assert moved.sum() == pytest.approx(120) and (sizes * moved).sum() == pytest.approx((sizes * shares).sum())


def test_words_are_encoded_as_in_their_texts():
    texts = ["", None, " \t ", "...", "Don't, I'll! naïve… café», Ünï.; x²,. 12,3% a$$$ $$$ '.s", "İstanbul. ﬁne, ½. ß! é̂. 漢字。 \x1c a\x85b. \U0001f600."]
    encoder = tokens.WordTokenizer(tokens.default_tokenizer())
    for rows in (texts, texts, [None], []):
        ids, bounds = encoder.encode(pa.array(rows, pa.string()))
        whole = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids + [tokens.END_ID] for t in rows]
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == whole


def test_packing_holds_every_token_once(docs):
    path = tokens.default_tokenizer()
    plain, expected = tokens.Tokenizer.from_file(path), {}
    for doc, row in rows_of(docs.dropDuplicates(["doc_id"])).items():
        expected[doc] = plain.encode(row["text"] or "", add_special_tokens=False).ids + [tokens.END_ID]
    pieces = packing.pack_documents(docs.dropDuplicates(["doc_id"]).coalesce(2), path).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        assert p["start"] == len(texts[p["doc_id"]])
        texts[p["doc_id"]] += np.frombuffer(p["ids"], "<u4").tolist()
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    assert texts == expected
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at == 2048 or at & (at - 1) == 0


def test_least_squares_solution_is_optimal():
    rng = np.random.default_rng(2)
    a, b = rng.random((8, 30)), rng.random(8) * 10
    x = packing.non_negative_least_squares(a, b)
    slope = a.T @ (a @ x - b)
    assert (x >= 0).all() and (slope > -1e-6).all() and abs(slope @ x) < 1e-6


def test_training_order_is_a_round_trip(docs, scratch, spark):
    for size in (1, 2, 5, 1000):
        assert sorted(training_order.permute(np.arange(size), size)) == list(range(size))
    sequences = training_order.token_sequences(docs, tokens.default_tokenizer(), window=64)
    training_order.write_training_order(sequences, f"{scratch}/order", shard_slots=16)
    stored = training_order.read_training_order(spark, f"{scratch}/order", shard_slots=16).collect()
    assert sorted(r["slot"] for r in stored) == list(range(len(stored))) and {len(r["ids"]) for r in stored} == {128}
    assert sorted(bytes(r["ids"]) for r in stored) == sorted(bytes(r["ids"]) for r in sequences.collect())
    resumed = training_order.read_training_order(spark, f"{scratch}/order", 20, shard_slots=16)
    assert resumed.count() == len(stored) - 20


def test_languages_are_told_apart(spark, docs):
    rng = random.Random(8)
    network = language_cnn.learn_languages(docs)
    rows = [(k, prose(rng, 60, ("en", "fr")[k % 2]), None, None, 0) for k in range(40)] + [(40, None, None, None, 0), (41, "123 %", None, None, 0)]
    found = rows_of(language_cnn.identify_languages(spark.createDataFrame(rows, DOC), network))
    assert sum(found[k]["lang_pred"] == ("en", "fr")[k % 2] for k in range(40)) >= 39
    assert {found[k]["lang_pred"] for k in (40, 41)} == {"und"}


def test_documents_without_any_label_are_kept(spark):
    docs = spark.createDataFrame([(1, "Some words.", None, "s", 11), (2, "More words.", None, "s", 11)], DOC)
    assert language_cnn.keep_known_languages(spark, docs, "").count() == 2


def test_pages_lose_what_their_site_repeats(spark):
    frame = '<html><body><div class="top7">Shop {k}</div><article><h1>Title {k}</h1><p>Same words. &amp;\n {k}<p>More</article><footer>c</footer></body></html>'
    rows = [(k, "http://a.example/x", frame.format(k=k)) for k in range(6)]
    plain = "<body><div>Log in here</div><p>Story number {k} is here.</p><!-- x --><script>var a = '</p>';</script></body>"
    rows += [(10 + k, "http://b.example/x", plain.format(k=k)) for k in range(5)] + [(20, None, None), (21, None, ""), (21, None, "")]
    found = site_templates.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {r["page_id"]: r["text"] for r in found}
    assert len(found) == len(rows)
    assert [texts[k] for k in range(6)] == [f"Title {k} Same words. & {k} More" for k in range(6)]
    assert [texts[10 + k] for k in range(5)] == [f"Story number {k} is here." for k in range(5)] and texts[20] == texts[21] == ""


def texts_of(spark, pages: list[str]) -> list[str]:
    rows = [(k, "http://a.example/x", page) for k, page in enumerate(pages)]
    found = rows_of(site_templates.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")), "page_id")
    return [found[k]["text"] for k in range(len(pages))]


def test_unique_text_beside_articles_stays(spark):
    page = "<body><div class='post'><p>Story {k} has its own words.</p><p>So it ends, {k}.</p></div>{more}</body>"
    for more in ("<article class='comment'><p>Nice</p></article>", "<article><h3>Next</h3></article><article><h3>Last</h3></article>"):
        found = texts_of(spark, [page.format(k=k, more=more) for k in range(6)])
        assert all(text.startswith(f"Story {k} has its own words. So it ends, {k}.") for k, text in enumerate(found))


def test_notices_in_articles_go_and_versions_of_a_text_stay(spark):
    notice = "<div><b>Stay informed</b><p>We write to our readers every week.</p></div>"
    story = "<article><p>Story {k} is told here in its own words, from the beginning to the end.</p>{notice}<p>Yes.</p><p>End {k}</p></article>"
    found = texts_of(spark, [story.format(k=k, notice=notice) for k in range(5)])
    assert found == [f"Story {k} is told here in its own words, from the beginning to the end. Yes. End {k}" for k in range(5)]
    version = "<article><p>The same long story stands on all of these pages.</p><p>Version {k}</p></article>"
    found = texts_of(spark, [version.format(k=k) for k in range(5)])
    assert found == [f"The same long story stands on all of these pages. Version {k}" for k in range(5)]


def test_notices_in_short_articles_go(spark):
    notice = "<div><h4>Become a member</h4><p>Members read every story of the week before all others do, and support our work.</p></div>"
    found = texts_of(spark, [f"<article><h1>Title {k}</h1><p>Rain fell on day {k}.</p>{notice}</article>" for k in range(5)])
    assert found == [f"Title {k} Rain fell on day {k}." for k in range(5)]


def test_common_headings_stay_with_unique_text(spark):
    story = "<article><p>The story of town {k} fills this page.</p><h2>Frequently asked questions</h2><p>Who lives in town {k}, and why?</p>{more}</article>"
    found = texts_of(spark, [story.format(k=k, more="") for k in range(5)])
    assert found == [f"The story of town {k} fills this page. Frequently asked questions Who lives in town {k}, and why?" for k in range(5)]
    more = "<h2>How to support the work we do</h2><p>Tell all your friends about these pages.</p>"
    assert texts_of(spark, [story.format(k=k, more=more) for k in range(5)]) == found


def test_menus_of_a_section_go_on_large_hosts(spark):
    menu = "<div><span>Rowing</span> <span>Sailing</span> <span>Swimming</span></div>"
    found = texts_of(spark, [f"<body>{menu * (k < 4)}<p>Story number {k} is here.</p></body>" for k in range(400)])
    assert found == [f"Story number {k} is here." for k in range(400)]


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((40, 16))
    vectors = np.concatenate((base, base[:20] + 0.05 * rng.standard_normal((20, 16)), base[:3]))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(vectors)] + [(100, None), (101, [0.0] * 16), (102, [float("nan")] * 16), (103, [])]
    found = rows_of(projection_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")), "vec_id")
    expected = components(list(range(len(vectors))), lambda a, b: linked[a, b])
    for k in range(len(vectors)):
        assert (found[k]["n_links"], found[k]["component_id"]) == (linked[k].sum() - 1, expected[k])
    assert all(found[k]["n_links"] == 0 and found[k]["kept"] for k in range(100, 104))


def test_links_are_found_among_many_similar_vectors(spark):
    """All vectors have a cosine of about 0.9 with each other, and 300 a partner near the threshold."""
    rng = np.random.default_rng(2)
    around = rng.standard_normal((12000, 128))
    around /= np.linalg.norm(around, axis=1, keepdims=True)
    around[:300] = around[300:600] + 1.65 * around[:300]
    around /= np.linalg.norm(around, axis=1, keepdims=True)
    vectors = np.hstack((np.full((12000, 1), 3.0), around)) / 10**0.5
    expected = (vectors @ vectors.T >= 0.95).sum(axis=1) - 1
    assert expected.sum() > 300
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    found = rows_of(projection_dedup.near_duplicate_vectors(table), "vec_id")
    assert [found[k]["n_links"] for k in range(12000)] == expected.tolist()


@pytest.mark.parametrize("bits", [0, 3, 12])
def test_every_length_of_bits_and_blocks_counts_links_once(spark, bits):
    rng = np.random.default_rng(7)
    base = rng.standard_normal((60, 16))
    vectors = np.repeat(base, 5, axis=0) + 0.02 * rng.standard_normal((300, 16))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame([(k, 1, v.tolist()) for k, v in enumerate(vectors)], "rep long, copies long, embedding array<double>")
    found = projection_dedup.linked_vectors(table, bits=bits, block_bytes=20 * 16 * 8).groupBy("rep").agg(F.sum("others").alias("others"))
    assert {r["rep"]: r["others"] for r in found.collect()} == dict(enumerate((unit @ unit.T >= 0.95).sum(axis=1) - 1))


def context_tree_log10(training: list[bytes], text: bytes, depth: int) -> float:
    """The definition, one choice at a time."""
    counts = defaultdict(lambda: [0, 0])
    longer = defaultdict(set)

    def choices(data: bytes):
        padded = b"\n" * depth + data
        for at in range(depth, len(padded)):
            for bit in range(8):
                yield padded[at - depth : at], (1 << bit) | padded[at] >> (8 - bit), padded[at] >> (7 - bit) & 1

    for data in training:
        for context, node, one in choices(data):
            for d in range(depth + 1):
                counts[context[depth - d :], node][one] += 1
                if d:
                    longer[context[depth - d + 1 :], node].add(context[depth - d :])

    def weighted(context: bytes, node: int) -> tuple[float, float]:
        a, b = counts[context, node]
        own = math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)
        if len(context) == depth:
            return own, own
        deeper = sum(weighted(c, node)[0] for c in longer[context, node])
        return np.logaddexp(own, deeper) - math.log(2), own

    total = 0.0
    for context, node, one in choices(text):
        chance = None
        for d in range(depth, -1, -1):
            a, b = counts[context[depth - d :], node]
            simple = ((b if one else a) + 0.5) / (a + b + 1)
            mixed, own = weighted(context[depth - d :], node)
            share = 1.0 if chance is None else math.exp(own - math.log(2) - mixed)
            chance = simple if chance is None else share * simple + (1 - share) * chance
        total += math.log10(chance)
    return total


def test_context_tree_follows_its_definition(spark):
    texts = ["the thing and the thing", "And  then\nthe end", None, "an other thing"]
    rows = [(k, t, k < 3) for k, t in enumerate(texts)]
    found = rows_of(context_tree.score_documents(spark.createDataFrame(rows, "doc_id long, text string, training boolean")))
    coded = [" ".join(words((t or "").lower())).encode() + b"\n" for t in texts]
    for k in (0, 2, 3):
        assert found[k]["score"] == pytest.approx(context_tree_log10(coded[:3], coded[k], context_tree.DEPTH), abs=1e-6)
    assert (found[3]["n_tokens"], found[3]["n_known"], found[3]["held_out"]) == (4, 2, True)


def test_url_rules(spark):
    urls = [
        (1, "https://WWW.Example.com/en/1?x=/es/", "allow", "www.example.com/en/"),
        (2, "http://m.example.com/en/1", "block", "example.com/en/"),
        (3, "http://example.com/fr/", "allow", "com/"),
        (4, "https://a.net/es/7#t", "block", "net/es/"),
        (5, "https://notexample.net/en/", "allow", None),
        (6, "https://casino.example.org/", "block", "*casino*"),
        (7, None, "allow", None),
        (8, "a.net/es/", "allow", None),
        (9, "http://example.com", "allow", None),
    ]
    pages = spark.createDataFrame([u[:2] for u in urls + urls[:1]], "page_id long, url string").withColumn("rule", F.lit(1))
    found = url_rules.judge_urls(pages, url_rules.SITE_RULES + url_rules.TOPIC_RULES).collect()
    assert len(found) == len(urls) + 1
    assert {(r["page_id"], r["verdict"], r["rule"]) for r in found} == {(u[0], u[2], u[3]) for u in urls}
    assert {r["host"] for r in found if r["page_id"] in (7, 8)} == {""}


@pytest.mark.parametrize(
    "run",
    [
        line_cleaning.clean_lines,
        simhash.near_duplicates,
        source_mix.mix_sources,
        lambda df: packing.pack_documents(df, tokens.default_tokenizer()),
        lambda df: language_cnn.identify_languages(df, language_cnn.learn_languages(df)),
        lambda df: context_tree.score_documents(df.withColumn("training", F.lit(True))),
        lambda df: projection_dedup.near_duplicate_vectors(df.selectExpr("doc_id as vec_id", "array(1.0d) as embedding")),
        lambda df: site_templates.main_text(df.selectExpr("doc_id as page_id", "text as url", "text as html")),
        lambda df: url_rules.judge_urls(df.selectExpr("doc_id as page_id", "text as url"), url_rules.SITE_RULES),
    ],
)
def test_empty_tables_give_empty_results(spark, run):
    assert run(spark.createDataFrame([], DOC)).count() == 0


def test_splitting_words_matches_the_pattern():
    texts = [" a  b\x0b c d ", None, "", "\n", "x"]
    found, offsets = split_words(pa.array(texts, pa.string()))
    assert [found.to_pylist()[a:b] for a, b in zip(offsets, offsets[1:])] == [words(t) for t in texts]


def test_memory_does_not_grow_with_the_shingles_of_a_text():
    texts = pa.array(["ab cd " * 700_000])
    tracemalloc.start()
    simhash.fingerprints_of(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # The bits of all 1.4 million shingles alone would take 717 MB as numbers of 8 bytes.
    assert peak < 250 << 20


def test_byte_strings_are_the_same_however_they_are_cut(monkeypatch):
    words, offsets = split_words(pa.array(["one two", None, "", "x", "a longer text of several words", "end"]))

    def strings() -> list[tuple[int, int]]:
        return [(int(t), int(k)) for keys, text in context_tree.byte_strings(words, offsets) for k, t in zip(keys, text)]

    whole = strings()
    assert Counter(t for t, _ in whole) == {0: 8, 1: 1, 2: 1, 3: 2, 4: 31, 5: 4}
    for size in (1, 3, 7, 20):
        monkeypatch.setattr(context_tree, "STRINGS_AT_ONCE", size)
        assert strings() == whole
