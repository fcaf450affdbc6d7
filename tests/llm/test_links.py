"""Components, URL verdicts, near-duplicate texts and vectors against plain searches."""

import math
import random
from urllib.parse import urljoin

import numpy as np
from pyspark.sql import functions as F

from ledgerspark.llm import jaccard_join
from ledgerspark.llm.components import connected_components
from ledgerspark.llm.jaccard_join import near_duplicates, similar_pairs
from ledgerspark.llm.url_filter import Rule, judge_urls, page_links
from ledgerspark.llm.vector_dedup import link_vectors

from .rows import ODD_TEXTS, components, documents, words


def test_components_of_chains_stars_and_loops(spark):
    draw = random.Random(7)
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(200, 260)]
    links += [(draw.randrange(1000, 1100), draw.randrange(1000, 1100)) for _ in range(60)] + [(3, 3), links[0]]
    edges = spark.createDataFrame([*links, (None, 5), (5, None)], "x bigint, y bigint")
    joined = [(a, b) for a, b in links if a != b]
    wanted = components({node for pair in joined for node in pair}, joined)
    assert {r.node: r.component for r in connected_components(edges).collect()} == wanted
    assert connected_components(edges.limit(0)).count() == 0


RULES = [Rule("net/", "block"), Rule("example.net/en/", "allow"), Rule("example.com/de/", "block"), Rule("org/fr/", "allow")]


def test_url_rules_and_aliases(spark):
    canonical = '<html><link rel="canonical" href="{}"></html>'
    refresh = '<meta http-equiv="refresh" content="0; url={}">'
    pages = {
        1: ("https://Sub.Example.NET/en/x?q=/de/", None, "sub.example.net", "/en/x", "example.net/en/", "allow"),
        2: ("http://a.net/x#y", "", "a.net", "/x", "net/", "block"),
        3: ("http://a.net", "", "a.net", "", None, "allow"),
        4: ("http://b.io/1", canonical.format("http://a.net/x"), "b.io", "/1", None, "block"),
        5: ("http://c.io/1", canonical.format("http://a.net/y") + refresh.format("http://z.org/fr/1"), "c.io", "/1", None, "allow"),
        6: ("http://badexample.com/de/", "", "badexample.com", "/de/", None, "allow"),
        7: (None, canonical.format("http://a.net/x"), "", "", None, "allow"),
        8: ("no scheme", None, "", "", None, "allow"),
        9: ("HTTP://EXAMPLE.com/de/ü?x", None, "example.com", "/de/ü", "example.com/de/", "block"),
    }
    frame = spark.createDataFrame([(i, *p[:2]) for i, p in pages.items()], "page_id bigint, url string, html string").withColumns(
        {"host": F.lit(1), "path": F.lit(1), "fit": F.lit(1), "id": F.lit(1)})
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(frame, RULES, page_links(frame)).collect()}
    assert got == {i: p[2:] for i, p in pages.items()}
    assert judge_urls(frame.limit(0), RULES, page_links(frame.limit(0))).count() == 0


def test_relative_targets_name_addresses_on_the_page_s_site(spark):
    urls = ["http://a.net/d/e/p.html?q=1/2#f", "https://a.net/d/", "http://a.net", "http://a.net?q"]
    targets = ["next.html", "?page=1", "../a", "../../../a?b/../c", "./", "..", "x/./y/../z#t", "/m/../n", "/", "#top",
               "//b.org/x", "http://c.org/y", "go?to=http://c.org/", "/go?to=http://c.org/"]
    cases = [(url, target) for url in urls for target in targets]
    frame = spark.createDataFrame([(u, f'<link rel="canonical" href="{t}">') for u, t in [*cases, (urls[0], "mailto:x@a.net")]],
                                  "url string, html string")
    assert sorted(tuple(r) for r in page_links(frame).collect()) == sorted((u, urljoin(u, t)) for u, t in cases)
    blocked = spark.createDataFrame([(1, "http://b.io/x/1", '<link rel="canonical" href="../de/2">'), (2, "http://b.io/de/2", None)],
                                    "page_id bigint, url string, html string")
    verdicts = judge_urls(blocked, [Rule("b.io/de/", "block")], page_links(blocked)).collect()
    assert {r.page_id: r.verdict for r in verdicts} == {1: "block", 2: "block"}


def shingles(text):
    said = ["".join(c.lower() if c.isascii() else c for c in w) for w in words(text)]
    return {tuple(said[i:i + 5]) for i in range(len(said) - 4)} if len(said) >= 5 else {tuple(said)} - {()}


def test_near_duplicates_equal_all_pairs(spark):
    draw = random.Random(8)
    passage = [f"p{i}" for i in range(30)]
    texts = []
    for group in range(25):
        base = [f"w{draw.randrange(3000)}" for _ in range(draw.choice([6, 30, 120]))] + (passage if group % 2 else [])
        for _ in range(draw.choice([2, 5, 9])):
            changed = list(base)
            for _ in range(draw.randrange(5)):
                changed[draw.randrange(len(changed))] = f"n{draw.randrange(10**6)}"
            texts.append(" ".join(changed))
    texts += [*ODD_TEXTS, texts[0].upper(), texts[0]]
    sets = [shingles(text) for text in texts]
    links = [(a, b) for b in range(len(sets)) for a in range(b) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    wanted = components(range(len(texts)), links)
    assert len(set(wanted.values())) < len(texts) - 20
    rows = [(i, text, "s") for i, text in enumerate(texts)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(spark, rows)).collect()}
    assert got == {i: (len(sets[i]), wanted[i]) for i in wanted}
    assert sorted(tuple(r) for r in similar_pairs(documents(spark, rows)).collect()) == sorted(links)


def test_copies_just_too_different_are_not_all_compared(spark, monkeypatch):
    """300 copies of one text, each with four words of its own, link with nothing: all pairs would be 44,850."""
    draw = random.Random(11)
    base, texts = [f"w{i}" for i in range(120)], []
    for i in range(300):
        changed = list(base)
        for part in range(4):
            changed[part * 30 + draw.randrange(8, 22)] = f"own{i}x{part}"
        texts.append(" ".join(changed))
    compared = []

    def counted(pairs, *others):
        compared.append(pairs.count())
        return linked(pairs, *others)

    linked = jaccard_join._linked
    monkeypatch.setattr(jaccard_join, "_linked", counted)
    found = near_duplicates(documents(spark, [(i, text, "s") for i, text in enumerate(texts)])).collect()
    sets = [shingles(text) for text in texts]
    links = [(a, b) for b in range(300) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    assert {r.doc_id: r.component_id for r in found} == components(range(300), links)
    assert sum(compared) < 3000


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates(documents(spark, [])).count() == 0
    assert similar_pairs(documents(spark, [])).count() == 0


def test_similar_vectors_are_found_and_no_others(spark):
    draw = np.random.default_rng(9)
    rows = []
    for centre in draw.normal(size=(60, 16)):
        for _ in range(5):
            vector = (centre + draw.normal(scale=draw.choice([0.02, 0.1, 0.2]), size=16)).tolist()
            rows.append((len(rows), int(draw.integers(2)), vector))
    rows.append((len(rows), *rows[0][1:]))
    odd = [None, [], [0.0] * 16, [math.nan] * 16, [math.inf] + [1.0] * 15, [None] + [1.0] * 15]
    plain, label = len(rows), rows[0][1]
    rows += [(plain + i, label, vector) for i, vector in enumerate(odd)] + [(plain + len(odd), None, rows[0][2])]
    vectors = np.array([r[2] for r in rows[:plain]])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    close = (vectors @ vectors.T >= 0.98) & np.equal.outer(*[[r[1] for r in rows[:plain]]] * 2)
    np.fill_diagonal(close, False)
    links = close.sum(axis=1)
    reach = components(range(plain), np.argwhere(close).tolist())
    frame = spark.createDataFrame(rows, "vec_id bigint, label int, embedding array<double>").withColumns(
        {"id": F.lit("other"), "vector": F.lit(0), "key": F.lit(0), "head": F.lit(0)})
    got = {r.vec_id: r for r in link_vectors(frame).collect()}
    assert len(got) == len(rows)
    assert all(got[i].n_links <= links[i] and reach[got[i].component_id] == reach[i] for i in range(plain))
    assert sum(got[i].n_links for i in range(plain)) >= 0.95 * links.sum() > 100
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(plain, len(rows)))
    assert link_vectors(frame.limit(0)).count() == 0


def test_tiny_and_huge_vectors_link_like_others(spark):
    draw = np.random.default_rng(10)
    centres = draw.normal(size=(10, 8))
    plain = [centre + draw.normal(scale=0.01, size=8) for centre in centres for _ in range(2)]
    sizes = [1.0, 1e-200, 1e200, 1e-320, 1e307]
    rows = [(i, 1, (vector * sizes[i % 5]).tolist()) for i, vector in enumerate(plain)]
    got = link_vectors(spark.createDataFrame(rows, "vec_id bigint, label int, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {i: (1, i - i % 2) for i in range(20)}
