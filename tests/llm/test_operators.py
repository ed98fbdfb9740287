"""Each text operator against a plain version over small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlewick.llm import archive, extraction, mixing, near_documents, near_vectors, packing, passages, quality, tokens, toxicity, url_rules
from candlewick.llm.components import components

WORD = "[^\x20\x09-\x0D]+"
DOCS = "doc_id long, text string, source string, id long, row string"


def _made_up_texts() -> list[str | None]:
    """Invented words: copies, near copies, shared passages, repeats, and empty, blank and long texts."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdeéß", k=rng.randint(1, 6)))
    texts: list[str | None] = [None, "", " \n\t", "one two", "ONE two", "la " * 60, "x" * 5000]
    passage = " ".join(word() for _ in range(60))
    for _ in range(12):
        base = [word() for _ in range(rng.randint(30, 200))]
        texts.append(" ".join(base))
        near = list(base)
        near[rng.randrange(len(near))] = "changed"
        texts += [" ".join(near), "\n".join(base[:10]) + "\n" + passage + "\n" + " ".join(base[10:20])]
    return texts + texts[7:12] * 3


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "a", "b", "b", "b"][i % 5], -i, "own") for i, t in enumerate(_made_up_texts())]
    return spark.createDataFrame(rows, DOCS).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def _texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def _roots(n: int, links) -> list[int]:
    up = list(range(n))
    for _ in range(n):
        before = list(up)
        for a, b in links:
            up[a] = up[b] = min(up[a], up[b])
        if up == before:
            break
    return up


def test_components(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (101, 100)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, 101: 100}


def test_near_documents(docs, nothing):
    texts = _texts(docs)
    sets = []
    for i in range(len(texts)):
        w = re.findall(WORD, texts[i].translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set())
    links = [(a, b) for b in range(len(sets)) for a in range(b) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = _roots(len(sets), links)
    got = near_documents.link(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(sets[i]), want[i], want[i] == i) for i in texts}
    assert near_documents.link(nothing).count() == 0


def test_near_documents_finds_a_shortened_copy(spark):
    words = [f"w{i}" for i in range(394)]  # 390 shingles, of which the copy has the first 300
    rows = spark.createDataFrame([(0, " ".join(words)), (1, " ".join(words[:304]))], "doc_id long, text string")
    assert sorted(map(tuple, near_documents.link(rows).collect())) == [(0, 390, 0, True), (1, 300, 0, False)]


def test_repeated_passages(docs, nothing):
    seen, want, texts = set(), {}, _texts(docs)
    for i in sorted(texts):
        w = re.findall(WORD, texts[i])
        gone = [False] * len(w)
        for j in range(len(w) - 19):
            window = tuple(w[j : j + 20])
            if window in seen:
                gone[j : j + 20] = [True] * 20
            seen.add(window)
        want[i] = (len(w), sum(gone), [x for x, g in zip(w, gone, strict=True) if not g])
    got = passages.remove_repeats(docs)
    assert {r.doc_id: (r.n_words, r.n_removed, re.findall(WORD, r.kept_text)) for r in got.collect()} == want
    assert got.columns == ["doc_id", "source", "id", "row", "n_words", "n_removed", "kept_text"]
    assert passages.remove_repeats(nothing).count() == 0


def test_near_vectors(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(30, 8))
    rows = [v.tolist() for v in np.concatenate([base, base + rng.normal(size=base.shape) * 0.25, base[:5], base[:5] * 7])]
    rows += [None, [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [], [1.0, 2.0], [2.0, 4.0]]
    usable = [bool(r) and None not in r and all(np.isfinite(r)) and any(r) for r in rows]
    cosine = lambda a, b: np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)
    links = [(a, b) for b in range(len(rows)) for a in range(b) if usable[a] and usable[b] and len(rows[a]) == len(rows[b]) and cosine(rows[a], rows[b]) >= 0.9]
    want = _roots(len(rows), links)
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    old, near_vectors.CELL_VECTORS = near_vectors.CELL_VECTORS, 10  # several cells
    try:
        got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.link(table).collect()}
    finally:
        near_vectors.CELL_VECTORS = old
    assert got == {i: (sum(i in x for x in links), want[i]) for i in range(len(rows))}


def test_near_vectors_compares_bounded_blocks(spark, monkeypatch):
    rng = np.random.default_rng(4)
    v = rng.normal(size=(400, 32))
    v[:150] = v[0] + rng.normal(size=(150, 32)) * 0.1  # near copies, which share a cell
    u = v / np.linalg.norm(v, axis=1, keepdims=True)
    near = u @ u.T >= 0.9
    want = _roots(len(v), zip(*np.nonzero(np.triu(near, 1)), strict=True))
    compare = near_vectors._compare

    def bounded(table, least):
        assert table.num_rows <= 160, table.num_rows
        return compare(table, least)

    monkeypatch.setattr(near_vectors, "CELL_VECTORS", 40)
    monkeypatch.setattr(near_vectors, "_compare", bounded)
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.link(table).collect()}
    assert got == {i: (int(near[i].sum()) - 1, want[i]) for i in range(len(v))}


def test_quality_counts_and_order(docs, nothing):
    rows = {r.doc_id: r for r in quality.judge(docs).collect()}
    assert len(rows) == docs.count() and rows[0].base_failed and not rows[0].kept
    assert (rows[5].n_words, rows[5].n_repeat_words, rows[5].base_failed) == (60, 60, True)
    order = quality.rule_order(docs)
    assert sorted(order) == sorted(quality.RULES) == sorted(quality.rule_order(nothing))


def test_packing_round_trip(docs, nothing):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    stored = tokens.pieces(docs, file, most=64).checkpoint()
    places, ids = {}, {}
    for r in packing.pack(stored, capacity=64).collect():
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
        ids[r.doc_id, r.start] = bytes(r.ids)
    for held in places.values():
        ends = [0] + [a + n for a, n in sorted(held)]
        assert [a for a, _ in sorted(held)] == ends[:-1] and ends[-1] <= 64
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(file)
    for i, text in _texts(docs).items():
        whole = b"".join(v for (d, _), v in sorted(ids.items()) if d == i)
        assert np.frombuffer(whole, "<u4").tolist() == [*plain.encode(text, add_special_tokens=False).ids, 2]
    assert packing.pack(tokens.pieces(nothing, file)).count() == 0


def test_token_ids_equal_the_plain_tokenizer():
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, encoder, rng = Tokenizer.from_file(file), tokens.Encoder(file), random.Random(2)
    signs = [" ", " ", " ", "  ", "\n", " \n", "\t", "a", "the", "It's", "'s", "'", ",", ".", "_", "7", "½", "é", "e\u0301", "中", "\u00a0", "\u2003", "\x1c", "😀", "<|endoftext|>"]
    for _ in range(4000):  # made-up texts
        text = "".join(rng.choices(signs, k=rng.randint(0, 12)))
        assert np.frombuffer(encoder.text(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_packing_needs_few_sequences(spark):
    rng = random.Random(3)
    lengths = [rng.choice((rng.randint(1, 60), rng.randint(1, 1024))) for _ in range(3000)]
    rows = packing.pack(spark.createDataFrame(list(enumerate(lengths)), "doc_id long, length long").checkpoint())
    used = rows.select("sequence_id").distinct().count()
    first_fit = packing._best_fit([], list(range(len(lengths))), lengths, 1024)
    assert -(-sum(lengths) // 1024) <= used <= len(first_fit)


def test_packing_goes_on_until_no_fewer_sequences_are_possible():
    rng = random.Random(5)
    lengths = [1024, 0] + [rng.randint(100, 600) for _ in range(1500)]
    best = packing.evolve(lengths, 1024, 1, [])
    assert sorted(i for s in best for i in s) == list(range(len(lengths)))
    assert max(sum(lengths[i] for i in s) for s in best) <= 1024
    first_fit = packing._best_fit([], list(range(len(lengths))), lengths, 1024)
    assert len(best) == packing.fewest(lengths, 1024) + 1 < len(first_fit)  # the empty piece lies alone


def test_filling_passes_over_pieces_of_equal_length():
    class Counted(list):
        reads = 0

        def __getitem__(self, i):
            self.reads += 1
            return super().__getitem__(i)

    lengths = Counted([900] * 500 + [100] * 4000)
    packed = packing._fill_up(list(range(4500)), lengths, 1024)
    assert len(packed) == 500 + 350 and sorted(i for s in packed for i in s) == list(range(4500))
    assert lengths.reads < 100 * len(lengths)


def test_a_word_is_remembered_once():
    encoder = tokens.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder.text("one word after another")
    assert {"word", "after", "another"} == set(encoder.after_space) and set(encoder.tokens) == {"one"}


def test_no_packing_needs_fewer_sequences_than_the_bound():
    assert packing.fewest([], 10) == 0
    assert packing.fewest([6, 6, 6], 10) == 3
    assert packing.fewest([7, 7, 4, 4], 10) == 3
    assert packing.fewest([5, 5, 5, 5, 3], 10) == 3


def test_mixing_comes_near_targets_of_small_sources(spark):
    rng = random.Random(4)
    rows = [(i, "w " * int(rng.lognormvariate(4, 0.7)), f"s{i % 6}") for i in range(90)]
    taken = mixing.with_copies(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    size = {i: len(re.findall(WORD, t)) for i, t, _ in rows}
    assert {r.doc_id: r.size for r in taken} == size
    for source in {r.source for r in taken}:
        own = [r for r in taken if r.source == source]
        assert own[0].source_size == sum(size[r.doc_id] for r in own)
        assert sum(r.size * r.copies for r in own) == pytest.approx(own[0].target, rel=0.1)


def test_mixing(docs, nothing):
    taken = mixing.with_copies(docs)
    rows = taken.collect()
    assert sorted(map(str, rows)) == sorted(map(str, mixing.with_copies(docs.repartition(3)).collect()))
    assert len(rows) == docs.count() and all(0 <= r.copies <= 3 for r in rows)
    targets = {r.source: (r.source_size, r.target) for r in rows}
    assert sum(s for s, _ in targets.values()) == pytest.approx(sum(t for _, t in targets.values()))
    assert mixing.mix(docs).count() == sum(r.copies for r in rows) and mixing.mix(nothing).count() == 0


def test_url_rules(spark):
    urls = ["http://a.Example.NET/en/x?q", "https://example.net/de", "http://net", "x", None, "http://notexample.com/de/", "http://b.example.com/de/1#t", "ftp://example.com/d"]
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("example.com", "/de/", "allow"), (None, "/", "block")], "host string, path string, verdict string")
    table = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = {r.page_id: (r.host, r.rule, r.verdict) for r in url_rules.apply_rules(table, rules).collect()}
    assert got == {
        0: ("a.example.net", "example.net/en/", "allow"), 1: ("example.net", "net/", "block"), 2: ("net", None, "allow"), 3: ("", None, "allow"), 4: ("", None, "allow"),
        5: ("notexample.com", None, "allow"), 6: ("b.example.com", "example.com/de/", "block"), 7: ("example.com", None, "allow"),
    }
    assert url_rules.apply_rules(table, rules.limit(0)).where("verdict = 'allow'").count() == len(urls)


def test_url_rules_over_many_rows_of_one_host(spark):
    rules = [("net", "/", "block"), ("b.net", "/a", "allow"), ("c.b.net", "/", "block"), ("net", "/a/b", "allow")]
    rng = random.Random(6)
    urls = [None] * 8000 + ["http://b.net/a"] * 4000
    urls += [f"http://{rng.choice(('', 'c.', 'x.c.', 'bb.'))}{rng.choice(('b.net', 'net', 'B.NET', 'org'))}{rng.choice(('', '/', '/a', '/a/b', '?/a', '/b#/a'))}" for _ in range(2000)]
    want = {}
    for i, u in enumerate(urls):
        m = re.match(r"http://([^/?#]*)([^?#]*)", u or "")
        site, path = (m[1].lower(), m[2]) if m else ("", "")
        fit = [(len(h + p), len(h), v, h + p) for h, p, v in rules if (site == h or site.endswith("." + h)) and path.startswith(p)]
        want[i] = (site, path, max(fit)[3] if fit else None, max(fit)[2] if fit else "allow")
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    small = "spark.sql.adaptive.coalescePartitions.enabled"  # else Spark joins parts as small as these
    spark.conf.set(small, "false")
    try:
        judged = url_rules.apply_rules(table, spark.createDataFrame(rules, "host string, path string, verdict string"))
        assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged.collect()} == want
        assert judged.where("url is null").select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.unset(small)


def test_archive_round_trip(spark, tmp_dir):
    long = "é" * 600
    pages = [(1, "http://a.example.net/x", long), (2, "http://example.net/", long), (3, None, None), (3, None, None), (4, "http://example.org/?a\nb", "short"), (5, "http://b.org", "short"), (None, "http://b.org", long)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    archive.write_archive(table, f"{tmp_dir}/archive")
    hosts = table.select(url_rules.host(F.col("url")).alias("host"))
    rows = archive.read_captures(spark, f"{tmp_dir}/archive", hosts).collect()
    digest = hashlib.sha1(long.encode()).hexdigest()
    kinds = sorted((str(r.page_id), r.record_type, r.refers_to, r.payload_bytes) for r in rows)
    assert kinds == sorted([("1", "revisit", "2", 1200), ("2", "response", None, 1200), ("3", "response", None, 0), ("3", "response", None, 0), ("4", "response", None, 5), ("5", "response", None, 5), ("None", "revisit", "2", 1200)])
    assert {r.payload_digest for r in rows if r.payload_bytes == 1200} == {digest}
    only = archive.read_captures(spark, f"{tmp_dir}/archive", hosts.where("host = 'example.net'")).collect()
    assert [bytes(r.payload).decode() for r in only] == [long]


def test_page_text(spark):
    page = "<html><head><title>t</title></head><body><div class='m1'>Menu of the site</div><div class='c'><p>Text {} &amp; more\n here<p>Second</div><div class='comments'><p>me too</p></div></body>"
    article = "<body><header>Site</header><article><header><h1>Title</h1></header><p>One<b> two</b></p><aside>Ad</aside><script>'</p>'</script></article>tail"
    pages = [(i, f"http://h.net/{i}", page.format(i)) for i in range(6)] + [(6, "http://h.net/6", article), (7, None, None), (8, "http://h.net", "a < b"), (9, "x", "<p>cut <a hre")]
    got = {r.page_id: r.text for r in extraction.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {**{i: f"Text {i} & more here\nSecond" for i in range(6)}, 6: "Title\nOne two", 7: "", 8: "a < b", 9: "cut"}


def test_page_text_leaves_out_what_articles_of_a_host_share(spark):
    page = "<body><script>{0}</script><article id='post-{0}'><h1>Title {1}</h1><p>Text {1}</p><div class='tools'>Send this to a friend</div></article></body>"
    pages = [(i, f"http://h.net/{i}", page.format(i, i)) for i in range(6)]
    pages += [(i, f"http://copies.net/{i}", page.format(i, "x")) for i in range(6, 12)]  # one article under six URLs
    got = {r.page_id: r.text for r in extraction.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {**{i: f"Title {i}\nText {i}" for i in range(6)}, **{i: "Title x\nText x\nSend this to a friend" for i in range(6, 12)}}


def test_page_text_leaves_out_texts_that_come_with_an_element(spark):
    # Made-up pages: no list names the menu, its text changes, and the calls for letters stand between an article's own paragraphs.
    menu = "<div class='m1'><a href='/'>Home of {0}</a> <a href='/b'>Things like {0}</a></div>"
    page = "<body>" + menu + "<article><p>{1} number {0}</p><p>Write to us!</p><p>The end of {0}</p></article><div class='x'></div></body>"
    long = "What happened to the people of this town in the long winter after the bridge had gone"
    pages = [(i, f"http://h.net/{i}", page.format(i, long)) for i in range(10)]
    other = "<body>" + menu + "<div class='text'><p>{1} number {0}</p></div></body>"
    pages += [(i, f"http://h.net/{i}", other.format(i, long)) for i in range(10, 20)]
    versions = "<body><article><p>" + long + "</p><p>Changed {0} times</p></article></body>"
    pages += [(i, f"http://versions.net/{i}", versions.format(i)) for i in range(20, 30)]
    assert "Home of 1 Things like 1" in [b.text for b in extraction.text_blocks(pages[1][2])[0] if not b.dropped]
    got = {r.page_id: r.text for r in extraction.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    want = {i: f"{long} number {i}\nThe end of {i}" for i in range(10)} | {i: f"{long} number {i}" for i in range(10, 20)}
    assert got == want | {i: f"{long}\nChanged {i} times" for i in range(20, 30)}


@pytest.mark.parametrize(
    ("page", "want"),
    [
        ("<body class='single no-sidebar'><p>Text</p></body>", "Text"),
        ("<body class='sidebar'><main class='post comments'><p>Text</p></main></body>", "Text"),
        ("<div class='has-sidebar overflow-hidden' style='overflow:hidden' data-id='menu' title='hidden'>Text</div>", "Text"),
        ("<div aria-hidden=false>Text</div><div class='big sidebar'>Side</div>", "Text"),
        ("<div>Text</div><div hidden>a</div><div aria-hidden='true'>b</div><div style='color:red; display: none'>c</div>", "Text"),
    ],
)
def test_only_whole_names_rule_text_out(page, want):
    assert [b.text for b in extraction.text_blocks(page)[0] if not b.dropped] == [want]


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(1)
    clean = lambda: " ".join(rng.choices("alpha beta gamma delta omega sigma".split(), k=30))
    rows = [(i, clean() + (" rotten scoundrel" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame([*rows, (400, None, None), (401, "", None)], "doc_id long, text string, label int")
    index = toxicity.fit(table, table.where("doc_id < 200"))
    scores = {r.doc_id: r.score for r in toxicity.score(table, index).collect()}
    assert len(scores) == 402 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.3) == bool(label) for i, _, label in rows[200:])
    # The pruned search finds what a full comparison finds.
    rng2 = np.random.default_rng(0)
    places = np.arange(min(5, len(index.terms)))
    counts = rng2.integers(1, 4, len(places))
    q = (1 + np.log(counts)) * index.idf[places]
    every = np.sort(np.concatenate([(q / np.linalg.norm(q)).astype(np.float32) @ b[places] for b in index.weights]))[::-1]
    found = toxicity.nearest(index, places, counts)[1]
    assert np.allclose(found, every[: len(found)], atol=1e-6)
    empty = toxicity.fit(table.limit(0), table.limit(0))
    assert toxicity.score(table, empty).count() == 402
