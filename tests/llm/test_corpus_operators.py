"""Every corpus operator against a plain version of its rule, on small rows made up for the test."""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from shopspark.llm import archives, byte_bpe, chunks, components, dom, extraction, layouts, ngram_join, packing, quality, queries, recompression, sharding, surrogates, trees, vectors

rng = random.Random(3)
WORDS = [f"w{i}" for i in range(400)]


def prose(n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


LONG, PASSAGE = prose(300), prose(70)
TEXTS = [
    LONG, LONG, LONG.replace("w7 ", "x7 "), LONG.upper(), prose(120) + " " + PASSAGE + "\n" + prose(30), PASSAGE + " " + prose(90), PASSAGE, prose(51),
    None, "", " \n\t", "one", "one", "same " * 200, "same " * 180, "Äö ü 🙂　x  y\r\n z ", prose(5000),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Ids out of order, one repeated row, one row without an id, and extra columns whose names operators use inside."""
    rows = [((i * 7) % 17, text, "rank", 1) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[4], (None, LONG, "x", 2)], "doc_id long, text string, start string, size int")


def empty(docs):
    return docs.where("false")


def shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_near_copies_equal_all_pairs(docs):
    sets = {r.doc_id: shingles(r.text) for r in docs.where("doc_id IS NOT NULL").collect()}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    rows = ngram_join.similar_documents(docs).collect()
    assert len(rows) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows if r.doc_id is not None} == {i: (len(s), root[i]) for i, s in sets.items()}
    assert ngram_join.similar_documents(empty(docs)).count() == 0


def test_parity_never_hides_a_similar_pair(spark):
    x = np.random.default_rng(1).integers(0, 2**63, 700, dtype=np.uint64)
    for y in (x[:600], x[50:], x[:520]):
        pair = spark.createDataFrame([(ngram_join.parity(x).tolist(), ngram_join.parity(y).tolist())], "x array<long>, y array<long>")
        assert pair.selectExpr(ngram_join.differing_bits("x", "y")).first()[0] <= len(np.setxor1d(x, y))


def test_repeated_passages_equal_a_search_of_all_windows(docs):
    check_repeats(docs)
    assert recompression.remove_repeats(empty(docs)).count() == 0


def test_a_passage_is_cut_at_each_of_its_places_in_a_document(spark):
    rows = []
    for k in range(0, 40, 4):
        passage, before, after = prose(60), prose(100), prose(100)
        twice = " ".join([before, passage, after] * 2)
        rows += [(k, f"{prose(80)} {passage} {prose(80)}"), (k + 1, twice), (k + 2, twice), (k + 1, f"{prose(9)} {before} {passage} {after}")]
    check_repeats(spark.createDataFrame(rows, "doc_id long, text string"))


def check_repeats(docs):
    words = [(r.doc_id, (r.text or "").encode().split()) for r in docs.collect()]
    least = {}
    for i, w in words:
        for k in range(len(w) - 49):
            if i is not None:
                least[tuple(w[k : k + 50])] = min(i, least.get(tuple(w[k : k + 50]), i))
    expected = Counter()
    for i, w in words:
        gone = set()
        for k in range(len(w) - 49):
            if i is not None and least[tuple(w[k : k + 50])] < i:
                gone |= set(range(k, k + 50))
        expected[i, len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone)] += 1
    rows = recompression.remove_repeats(docs)
    assert rows.columns == [*docs.columns, "n_removed"]
    assert Counter((r.doc_id, r.n_removed, b" ".join((r.text or "").encode().split())) for r in rows.collect()) == expected


def test_tokens_equal_the_tokenizer_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    codec = tiktoken.Encoding("t", pat_str=chunks.PATTERN, mergeable_ranks=chunks.read_ranks(path), special_tokens={})
    rows = byte_bpe.token_digests(docs, path).collect()
    sha = lambda data: hashlib.sha256(data).hexdigest()
    expected = Counter()
    for r in docs.collect():
        ids = codec.encode_ordinary(r.text or "")
        expected[r.doc_id, len(ids), sha(",".join(map(str, ids)).encode()), sha((r.text or "").encode())] += 1
    assert Counter(map(tuple, rows)) == expected
    bpe = byte_bpe.ByteBpe(chunks.read_ranks(path))
    for text in ("a" * 3000, "=-" * 500, "  a \n\n b\t", "ababababab" * 40, "日本語" * 50):
        assert bpe.encode(text) == codec.encode_ordinary(text)


def test_packing_places_every_token_once(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = packing.pack_documents(docs, path, size=256).collect()
    codec = tiktoken.Encoding("t", pat_str=chunks.PATTERN, mergeable_ranks=chunks.read_ranks(path), special_tokens={})
    expected = Counter()
    for r in docs.collect():
        ids = np.array([*codec.encode_ordinary(r.text or ""), 1], dtype="<u4")
        for at in range(0, len(ids), 256):
            expected[r.doc_id, at, len(ids[at : at + 256]), ids[at : at + 256].tobytes(), len(ids)] += 1
    assert Counter((r.doc_id, r.start, r.length, bytes(r.ids), r.doc_tokens) for r in rows) == expected
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 256 and set(ends) == set(range(len(ends)))
    assert packing.pack_documents(empty(docs), path).count() == 0


def test_packed_documents_hold_the_ids_that_the_digests_are_made_from(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.pack(spark, queries.table(spark, str(tmp_path), "documents"), str(tmp_path)).collect()
    digests = queries.packed_sequences(spark, str(tmp_path)).collect()
    assert all(len(r.ids) == 4 * r.length for r in pieces)
    assert Counter((r.doc_id, r.start, zlib.crc32(r.ids)) for r in pieces) == Counter((r.doc_id, r.start, r.ids_crc32) for r in digests)


def test_shards_are_even_and_gapless_and_rebalancing_moves_little(spark, docs):
    many = spark.range(3000).selectExpr("id AS doc_id", "repeat('x', CAST(id % 97 AS INT)) AS text")
    rows = sharding.shard_documents(many, shards=4).collect()
    size = Counter()
    for r in rows:
        size[r.shard] += r["size"]
    assert max(size.values()) - min(size.values()) <= 0.01 * max(size.values())
    for shard in range(4):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard_documents(docs).count() == docs.count() and sharding.shard_documents(empty(docs)).count() == 0
    loads = spark.range(1000).selectExpr("CAST(id AS INT) AS virtual_slot", "100 + id % 7 AS bytes")
    first = sharding.assign_slots(loads, 4)
    second = sharding.assign_slots(loads, 5, first)
    moved = first.alias("a").join(second.alias("b"), "virtual_slot").where("a.shard <> b.shard").select("b.shard", "b.version").collect()
    assert {(r.shard, r.version) for r in moved} == {(4, 2)} and 190 <= len(moved) <= 210


def test_a_stored_slot_map_keeps_documents_in_place(spark, tmp_path):
    docs = spark.range(4000).selectExpr("id AS doc_id", "repeat('x', CAST(id % 97 AS INT)) AS text")
    before = {r.doc_id: r.shard for r in sharding.shard_documents(docs, 4, map_path=f"{tmp_path}/map").collect()}
    stored = spark.read.parquet(f"{tmp_path}/map")
    after = {r.doc_id: r.shard for r in sharding.shard_documents(docs, 5, current=stored).collect()}
    moved = [i for i in before if after[i] != before[i]]
    assert {after[i] for i in moved} == {4}
    assert sum(i % 97 + 1 for i in moved) <= 0.22 * sum(i % 97 + 1 for i in before)


def test_columns_with_the_names_of_results_do_no_harm(spark, tmp_path):
    """All texts are made up."""
    names = ["score", "kept", "n_removed", "text_code", "repeats", "n_entities", "_code", "is_copy", "start", "ids"]
    texts = [prose(80) + " Mail ann.lee@mail.example.com.", None, "", PASSAGE + " " + prose(60), PASSAGE + " " + prose(60)]
    plain = [(i, text, len(text or "")) for i, text in enumerate([*texts, texts[0]])]
    docs = spark.createDataFrame([(*row, *range(len(names))) for row in plain], ["doc_id", "text", "n_chars", *names])
    judged = quality.judge_quality(docs, None)
    assert judged.columns[-1] == "score" and {r.score for r in judged.collect()} == {1.0}
    assert {r.n_removed for r in recompression.remove_repeats(docs).collect()} == {0, 70, 82}
    assert {r.n_entities for r in surrogates.replace_personal_data(docs, "k").collect()} == {0, 1}
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "n_chars", *names] and all(tuple(r[3:]) == tuple(range(len(names))) for r in docs.collect())
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == {0, 3, 4}


def test_surrogates_hide_entities_and_keep_the_rest(spark, docs):
    # all personal data here is invented
    texts = ["Mail Ann.Lee@mail.example.com, call +1 (017) 555-7713.", "ann.lee@mail.example.com or +1 017 555 7713; card 4485 1684 1440 7321", "Frau Keller, 10.20.30.40.", "room 12, 2024-01-02"]
    rows = surrogates.replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "k").orderBy("doc_id").collect()
    new = [r.text for r in rows]
    assert [r.n_entities for r in rows] == [2, 3, 2, 0] and new[3] == texts[3] and new[2].startswith("Frau ")
    assert not any(x in " ".join(new) for x in ("lee@", "7713", "7321", "Keller", "10.20.30.40"))
    mail = new[0].split()[1].rstrip(",")
    assert new[1].startswith(mail.lower()) and [c for c in new[0] if not c.isalnum()] == [c for c in texts[0] if not c.isalnum()]
    same = surrogates.replace_personal_data(docs, "k")
    assert Counter(r.text for r in same.collect()) == Counter(r.text for r in docs.collect()) and same.columns[:-1] == docs.columns
    assert surrogates.replace_personal_data(empty(docs), "k").count() == 0


def test_a_name_has_one_surrogate_in_all_its_mentions(spark):
    # all names and numbers here are invented
    texts = [
        "Mr John McDonald met Dr McDonald-O'Brien. McDonald left; O'Brien's dog stayed.", "Ms Mary Ann King, then King again, not Kingston",
        "2024-01-02 2024-01-03, ISBN 978-3-16-148410-0 and 9783161484100, order 4111111111111112", "212 555 0198 or 4111 1111 1111 1111",
    ]
    rows = surrogates.replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "k").orderBy("doc_id").collect()
    first, second, third, fourth = (r.text for r in rows)
    _, _, mc, _, _, double, again, *rest = first.replace(".", "").split()
    assert double.split("-")[0] == mc == again and rest[1] == double.split("-")[1] + "'s"
    assert not any(name in first + second for name in ("John", "McDonald", "Brien", "Mary", "Ann ", "King,", "King "))
    assert second.split()[3].rstrip(",") == second.split()[5] and second.endswith("not Kingston")
    assert third == texts[2] and [r.n_entities for r in rows] == [2, 1, 0, 2]
    assert "0198" not in fourth and "1111" not in fourth


def test_clashing_surrogates_are_drawn_again(spark):
    entities = spark.range(400).selectExpr("concat('(', lpad(CAST(id AS STRING), 3, '0'), ')') AS entity")  # three digits leave few surrogates
    draws = {r.identity: r.draw for r in surrogates.later_draws(entities, "k").collect()}
    new = entities.collect()
    made = spark.createDataFrame([(r.entity, draws.get("number:" + r.entity[1:-1], 0)) for r in new], "e string, d int").selectExpr(surrogates.surrogate("e", "d", "k"))
    made = [r[0] for r in made.collect()]
    assert len(set(made)) == 400 and not set(made) & {r.entity for r in new}


def test_vectors_find_links_and_skip_odd_ones(spark):
    base = np.random.default_rng(2).normal(size=(60, 16))
    rows = [(i, v.tolist(), 1) for i, v in enumerate(base)] + [(100 + i, (base[i % 3] + 0.01 * i / 16).tolist(), 1) for i in range(30)]
    rows += [(200, base[0].tolist(), 1), (201, base[0].tolist(), 2), (202, base[0].tolist(), None), (203, None, 1), (204, [0.0] * 16, 1), (205, [float("nan")] * 16, 1), (206, [1.0], 1), (207, [], 1)]
    good = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if label == 1 and v and len(v) == 16 and np.isfinite(v).all() and any(v)}
    found = {r.vec_id: r for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert len(found) == len(rows)
    for i in found:
        assert found[i].n_links == sum(i != j and i in good and good[i] @ good[j] >= 0.93 for j in good), i
    assert found[200].component_id == 0 and found[201].kept and found[205].kept


def test_vectors_of_each_length_link_among_themselves(spark):
    schema = "vec_id long, embedding array<float>, label int"
    unusable = spark.createDataFrame([(1, None, 1), (2, [0.0, 0.0], 1), (3, [1.0, 2.0], None)], schema)
    for rows in (unusable, unusable.where("false")):
        found = vectors.near_vectors(rows).collect()
        assert sorted(map(tuple, found)) == [(r.vec_id, 0, r.vec_id, True) for r in rows.collect()]
    mixed = [(i, [float(i), 1.0, 9.0 - i], 1) for i in range(8)] + [(10, [1.0, 2.0], 1), (11, [1.0, 2.0], 1), (12, [1.0, 2.0], 2)]
    found = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_vectors(spark.createDataFrame(mixed, schema)).collect()}
    assert [found[i] for i in (10, 11, 12)] == [(1, 10), (1, 10), (0, 12)]


def test_links_just_above_the_limit_are_found(spark):
    """Made-up pairs with a cosine of 0.931 to 0.95, among many other vectors of their label."""
    draw = np.random.default_rng(8)
    first, turn = draw.normal(size=(2, 1500, 64))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    turn -= (turn * first).sum(axis=1, keepdims=True) * first
    turn /= np.linalg.norm(turn, axis=1, keepdims=True)
    cosine = draw.uniform(0.931, 0.95, (1500, 1))
    second = cosine * first + np.sqrt(1 - cosine**2) * turn
    rows = [(i, vector.tolist(), 1) for i, vector in enumerate(np.concatenate([first, second]))]
    found = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert found.where("n_links > 0").count() >= 0.98 * len(rows)


def test_components_reach_the_smallest_id(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(5, 5)]
    found = {r.id: r.component_id for r in components.connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 130)}


def test_quality_counts_and_held_out_labels(spark, docs):
    text = "a b c a b c\nx $5 & y\nx $5 & y\n\nend"
    counts, _ = quality.document_statistics([text, None, "é è"])
    assert counts.tolist() == [[15, 19, 4, 1, 14], [0, 0, 0, 0, 0], [2, 2, 0, 0, 0]]
    made = [(i, prose(100) if i % 2 else prose(100).replace(" ", "!! ").upper(), i % 2) for i in range(200)]
    labelled = spark.createDataFrame(made, "doc_id long, text string, quality int")
    model = quality.fit_quality(labelled.where("doc_id < 100"), labelled.select("doc_id", "quality"))
    rows = quality.judge_quality(labelled.where("doc_id >= 100"), model).collect()
    assert all(r.kept == bool(r.quality) for r in rows)
    assert quality.fit_quality(empty(docs), labelled) is None and quality.judge_quality(docs, None).count() == docs.count()


def test_constrained_trees_never_rise():
    x = np.random.default_rng(4).uniform(size=(2000, 2))
    model = trees.fit(x, (np.sin(9 * x[:, 0]) + x[:, 1] > 0.7).astype(float), np.array([-1, 0]))
    for other in (0.1, 0.5, 0.9):
        line = model.log_odds(np.column_stack([np.linspace(0, 1, 200), np.full(200, other)]))
        assert (np.diff(line) <= 1e-9).all()


def test_main_text_of_unseen_layouts(spark):
    made = [(i, "u", layouts.layout([prose(30) + "." for _ in range(4)], rng)) for i in range(120)]
    pages = spark.createDataFrame(made, "page_id long, url string, html string")
    model = extraction.fit_extraction(pages.where("page_id < 60"))
    right = 0
    for _, _, html in made[60:]:
        page = dom.parse(html)
        part = [False]
        for parent, attributes in zip(page.parents[1:], page.attributes[1:]):
            part.append(attributes["data-part"] == "main" if "data-part" in attributes else part[parent])
        right += extraction.main_texts([html], model) == [extraction.blocks(page, part)]
    assert right >= 54
    odd = [None, "", "<", "<p", "<script>x", "<div>" * 3000 + "deep"]
    assert extraction.main_texts(odd, model)[:2] == ["", ""]
    plain = dom.parse("<p>a &amp; <b>b\n c<p>d<ul><li>e<li>f</ul>")
    assert extraction.blocks(plain, [True] * len(plain.tags)) == "a & b c\nd\ne\nf"


ARTICLE = """<html><body><nav><ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li></ul></nav>
<article><h1>The <em>old</em> mill</h1>
<p>The mill stood by the river for two hundred years, and <a href="/miller">the last miller</a> remembered every flood, every
dry summer and <b>each</b> of the stones.</p>
<p><a href="/stones">A long list of all the stones that were ever used there</a> hangs at the door.</p>
<ul><li>It grinds wheat, says <a href="/w">the warden of the mill</a>, on most days.
<ul><li>On Sundays it grinds nothing, as the <code>sluice</code> stays closed.</li></ul></li></ul>
<p>Visitors come by train, by boat or on foot, and they stay <span>longer than they had planned</span>, as people do.</p></article>
<div class="sidebar"><a href="/a">Other mills</a> <a href="/b">Other rivers</a></div>
<footer><p>Copyright, <a href="/legal">legal notes</a></p></footer></body></html>"""
ARTICLE_TEXT = """The old mill
The mill stood by the river for two hundred years, and the last miller remembered every flood, every dry summer and each of the stones.
A long list of all the stones that were ever used there hangs at the door.
It grinds wheat, says the warden of the mill, on most days.
On Sundays it grinds nothing, as the sluice stays closed.
Visitors come by train, by boat or on foot, and they stay longer than they had planned, as people do."""


def test_links_and_emphasis_stay_in_their_text(spark, data_root):
    """A page written for the test, with links in its paragraphs; the trees learn from the pages of the test tables."""
    trees = extraction.fit_extraction(spark.read.parquet(f"{data_root}/sf0.01/pages.parquet"))
    assert extraction.main_texts([ARTICLE, None], trees) == [ARTICLE_TEXT, ""]


@pytest.mark.parametrize("words, count", [(7, 4), (900, 20)])
def test_main_text_of_tables_with_only_short_or_only_long_pages(spark, words, count):
    made = [(i, "u", layouts.layout([f"{prose(words)}." for _ in range(count)], rng)) for i in range(60)]
    assert all(len(html) > 50_000 for _, _, html in made) or words == 7
    pages = spark.createDataFrame(made, "page_id long, url string, html string")
    texts = extraction.main_texts([html for _, _, html in made], extraction.fit_extraction(pages))
    right = 0
    for (_, _, html), text in zip(made, texts):
        page = dom.parse(html)
        part = [False]
        for parent, attributes in zip(page.parents[1:], page.attributes[1:]):
            part.append(attributes["data-part"] == "main" if "data-part" in attributes else part[parent])
        right += text == extraction.blocks(page, part)
    assert right >= 54


def test_without_training_all_text_is_main_text(spark):
    nothing = extraction.fit_extraction(spark.createDataFrame([], "page_id long, url string, html string"))
    assert extraction.main_texts(["<div><p>a</p><p>b</p></div>"], nothing) == ["a\nb"]


def test_elements_that_are_never_closed_hide_only_themselves():
    def text(html):
        page = dom.parse(html)
        return extraction.blocks(page, [True] * len(page.tags))

    for name in ("svg", "math", "object", "noscript"):
        assert text(f"<p>a</p><{name} x='1'><p>b</p><{name}>hidden</{name}><p>c</p>") == "a\nb\nc"
        assert text(f"<p>a</p><{name}><{name}>hidden</{name}>hidden</{name}><p>c</p>") == "a\nc"
    assert text("<div><a><svg><text>hidden</text></a>b</div>") == "b"


def test_archive_records_with_spaces_or_errors_in_their_header(spark, tmp_path):
    # the damaged header lines are made up for the test
    about = b"1 0 o\nURL IP-address Archive-date Content-type Archive-length\n"
    lines = [
        ("http://a/b c", "1.2.3.4 20010203040506 text/html 4"), ("http://a/2", "1.2.3.4 20010203040506 text/html; charset=utf-8 4"),
        ("http://a/3", "1.2.3.4 20010203040506 4"), ("http://a/5", "1.2.3.4 never text/html 4"), ("http://a/4", "1.2.3.4 20010203040506 text/html many"),
        ("http://a/6", "1.2.3.4 20010203040506 text/html 99999"), ("http://a/7", "1.2.3.4 20010203040506 text/html 4"),
    ]
    (tmp_path / "arc").mkdir()
    first = f"filedesc://a.arc 0.0.0.0 20010203040506 text/plain {len(about)}\n".encode() + about + b"\n"
    (tmp_path / "arc" / "a.arc").write_bytes(first + b"".join(f"{url} {rest}\nbody\n".encode() for url, rest in lines))
    unread = archives.convert(spark, str(tmp_path / "arc"), str(tmp_path / "warc"), "X-Number").collect()
    rows = {r.uri: bytes(r.payload) for r in archives.read_warc(spark, str(tmp_path / "warc")).collect()}
    assert rows == {f"http://a/{k}": b"body" for k in ("b c", "2", "3", "7")}
    assert {(r.line.split()[0], r.reason) for r in unread} == {("http://a/4", "no length"), ("http://a/5", "no date"), ("http://a/6", "cut short")}


def test_archives_of_both_versions(spark, tmp_path):
    def record(line: str, body: bytes) -> bytes:
        return f"{line} {len(body)}\n".encode() + body + b"\n"

    def page(number: int, payload: bytes) -> bytes:
        return f"HTTP/1.0 200 OK\r\nX-Number: {number}\r\n\r\n".encode() + payload

    names = "URL IP-address Archive-date Content-type Archive-length", "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"
    big = b"\xff\n\r\n" + b"x" * 2000
    (tmp_path / "arc").mkdir()
    for version, more in ((1, ""), (2, " 200 - - 0 a.arc")):
        first = record(f"filedesc://a.arc 0.0.0.0 20010203040506 text/plain{more}", f"{version} 0 o\n{names[version - 1]}\n".encode())
        body = [record(f"http://a/{version}{k} 1.2.3.4 20010203040506 text/html{more}", page(10 * version + k, p)) for k, p in enumerate((big, b"", b"small"))]
        (tmp_path / "arc" / f"{version}.arc").write_bytes(first + b"".join(body) + b"http://cut/ 1.2.3.4 20010203040506 text/html 99\nshort")
    archives.convert(spark, str(tmp_path / "arc"), str(tmp_path / "warc"), "X-Number")
    rows = {r.uri: r for r in archives.read_warc(spark, str(tmp_path / "warc")).collect()}
    assert len(rows) == 6
    assert rows["http://a/20"].record_type == "response" and bytes(rows["http://a/20"].payload) == big
    copy = rows["http://a/10"]
    assert (copy.record_type, copy.payload_bytes, copy.refers_to) == ("revisit", len(big), rows["http://a/20"].record_id)
    assert copy.payload_digest == hashlib.sha1(big).hexdigest() and {rows[f"http://a/{v}{k}"].record_type for v in "12" for k in "12"} == {"response"}
