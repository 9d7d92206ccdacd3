"""Jobs that compare texts with each other or with what the corpus holds."""

import functools
import math
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
import zlib

from loglens.llm import decontamination, language_model, simhash, url_filter


def test_fingerprint_bit_by_bit():
    text = "One two\tTHREE four one two three"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(len(words) - 2)]
    want = sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == want
    assert simhash.fingerprint("a b") == xxhash.xxh64_intdigest(b"a b", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_links_agree_with_comparing_all_pairs(spark):
    """A small tile size sends every bucket through the split into tiles."""
    rng = random.Random(1)
    base = [rng.getrandbits(64) for _ in range(40)]
    prints = list({p ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for p in base for _ in range(12)} | {0, 7})
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    rows = spark.createDataFrame([(p,) for p in signed], "print bigint")
    keys = ["table", "shared", "low", "high"]
    for size in (3, 2048):
        tiles = simhash.tiles(rows, 3, size).repartition(4, *keys).sortWithinPartitions(*keys, "ones", "print")
        found = {r.node: r.root for r in simhash.components(simhash.tile_links(tiles, 3)).collect()}
        a, b = zip(*[(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3])
        order = np.argsort(signed)
        rank = np.argsort(order)
        labels = simhash.merged(np.arange(len(prints)), rank[list(a)], rank[list(b)])
        want = {signed[order[i]]: signed[order[k]] for i, k in enumerate(labels) if i != k}
        assert found == want


def test_short_items_and_shared_instructions():
    words = [f"w{k}" for k in range(400)]
    short = {length: " ".join(words[20 * length:20 * length + length]) for length in (5, 6, 9, 12)}
    order = "answer the question below with one of the choices and explain your choice in a few words"
    items = [*short.items(), *[(100 + k, f"{order} {' '.join(words[300 + 5 * k:305 + 5 * k])} now") for k in range(20)]]
    passages = decontamination.Passages(items)
    found = lambda text: [item for item, *_ in passages.leaks(text)]
    assert [found(f"x y {text} z") for text in short.values()] == [[], [6], [9], [12]]
    everyone = list(range(100, 120))
    assert found(" ".join(short[12].split()[:-1])) == [] and found(order) == everyone
    assert found(dict(items)[107]) == everyone
    assert max(passages.leaks(dict(items)[107]), key=lambda leak: leak[1])[:2] == (107, len(dict(items)[107].split()))
    same = decontamination.Passages([(k, dict(items)[107]) for k in range(30)])
    assert len(same.leaks(dict(items)[107])) == 30


def test_sequences_that_share_a_hash_are_told_apart():
    rng = np.random.default_rng(3)
    for size in (1, 2, 5000):
        sequence = np.unique(rng.integers(0, 1 << 48, size))
        table = language_model.lookup_table(sequence, sequence / 7)
        wanted = rng.choice(sequence, 3 * size)
        assert (language_model.looked_up(wanted, *table) == wanted / 7).all()
        assert size < 5000 or len(np.unique(language_model.slots(sequence, 13))) < len(sequence)


def weigh_all_contexts(learned):
    """A function (text) -> log10 probability, by the recursive definition of context-tree weighting."""
    depth = language_model.DEPTH
    seen, longer = {}, {}
    for text in learned:
        data = language_model.encoded(text)
        for at in range(depth, len(data)):
            bits = f"{data[at]:08b}"
            for d in range(depth + 1):
                context = data[at - d:at]
                if d:
                    longer.setdefault(context[1:], set()).add(context)
                for k in range(8):
                    seen.setdefault((context, bits[:k]), [0, 0])[int(bits[k])] += 1

    def alone(node):
        zeros, ones = seen.get(node, (0, 0))
        return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)

    @functools.cache
    def mixed(context, before):
        if len(context) == depth:
            return alone((context, before))
        below = sum(mixed(child, before) for child in longer.get(context, ()) if (child, before) in seen)
        return float(np.logaddexp(alone((context, before)), below)) - math.log(2)

    def probability(text):
        data, total = language_model.encoded(text), 0.0
        for at in range(depth, len(data)):
            bits = f"{data[at]:08b}"
            for k in range(8):
                one, left, own = 0.0, 1.0, 0.5
                for d in range(depth + 1):
                    node = (data[at - d:at], bits[:k])
                    if node in seen:
                        own = (seen[node][1] + 0.5) / (sum(seen[node]) + 1)
                    share = 1.0 if d == depth else math.exp(alone(node) - math.log(2) - mixed(*node))
                    one, left = one + left * share * own, left * (1 - share)
                total += math.log10(one if bits[k] == "1" else 1 - one)
        return total

    return probability


def test_byte_model_without_training_texts(spark):
    held_out = next(i for i in range(99) if zlib.crc32(str(i).encode()) % 10 == 0)
    row = language_model.text_scores(spark.createDataFrame([(held_out, "abc")], "doc_id bigint, text string")).first()
    assert math.isclose(row.score, -4 * math.log10(256)) and row.bits_per_byte == pytest.approx(8)


def test_urls(spark):
    good = [f"https://www.example.com/en/story-{k}" for k in range(60)]
    bad = [f"http://pills{k}.example.net/es/buy?x={k}" for k in range(60)]
    odd = ["HTTP://WWW.Example.COM/en/x#y", "https://example.com/en/", "https://a.net", None, "no scheme", "x://b.org/en/story-1"]
    pages = spark.createDataFrame([(i, u, "") for i, u in enumerate(good + bad + odd)], "page_id bigint, url string, html string")
    rows = {r.page_id: r for r in url_filter.judged_urls(pages).collect()}
    assert all(rows[k].verdict == "allow" and rows[k].rule == "www.example.com/en/" for k in range(60))
    assert all(rows[k].verdict == "block" and rows[k].rule == "net/es/" for k in range(60, 120))
    got = [(rows[120 + k].host, rows[120 + k].path, rows[120 + k].rule) for k in range(6)]
    assert got == [("www.example.com", "/en/x", "www.example.com/en/"), ("example.com", "/en/", "example.com/en/"), ("a.net", "", None),
                   ("", "", None), ("", "", None), ("b.org", "/en/story-1", None)]
    assert [rows[k].verdict for k in (123, 124, 125)] == ["block", "block", "allow"]


def test_url_model_equals_counting_sequences(spark):
    rng = random.Random(4)
    def address():
        return "^^^" + "".join(rng.choice("ab/é") for _ in range(rng.randrange(0, 12))) + "$"
    examples = [(rng.choice(["allow", "block"]), address()) for _ in range(60)]
    counts = {v: Counter(a[end - size:end] for verdict, a in examples if verdict == v
                         for end in range(4, len(a) + 1) for size in range(1, 5)) for v in ("allow", "block")}
    seen = counts["allow"] + counts["block"]

    def probability(verdict, gram):
        shorter = probability(verdict, gram[1:]) if len(gram) > 1 else 1 / 256
        total = sum(n for g, n in counts[verdict].items() if len(g) == len(gram) and g[:-1] == gram[:-1])
        return (counts[verdict][gram] + 2 * shorter) / (total + 2)

    def score(address):
        known = [next((address[end - size:end] for size in (4, 3, 2, 1) if address[end - size:end] in seen), None)
                 for end in range(4, len(address) + 1)]
        return sum(math.log(probability("allow", g) / probability("block", g)) if g else 0 for g in known) / len(known)

    ratios = url_filter.log_ratios(spark.createDataFrame(examples, "verdict string, address string"))
    judged = [address() for _ in range(30)] + ["^^^zz$", "^^^$", "^^^" + "ab/" * 20_000 + "$"]
    urls = spark.createDataFrame(list(enumerate(judged)), "number bigint, address string")
    found = {r.number: r.score for r in url_filter.likelihood_differences(urls, ratios).collect()}
    assert all(found[k] == pytest.approx(score(a), abs=1e-9) for k, a in enumerate(judged))
