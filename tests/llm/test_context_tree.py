import math
import zlib
from collections import Counter

from basketflow.llm import context_tree, grams
from tests.llm.rows import ODD_TEXTS, SCHEMA, documents, prose


def kt(zeros, ones):
    return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)


def slow_tree(train, depth):
    """Context-tree weighting by its recursive definition."""
    counts = Counter()
    for text in train:
        data = b"\n" * depth + text + b"\n"
        for i in range(depth, len(data)):
            for bit in range(8):
                seen = (1 << bit) | (data[i] >> (8 - bit))
                for d in range(depth + 1):
                    counts[data[i - d : i], seen, data[i] >> (7 - bit) & 1] += 1
    longer = {}
    for context, seen, _ in counts:
        if context:
            longer.setdefault((context[1:], seen), set()).add(context)

    def coded(context, seen):
        own = kt(counts[context, seen, 0], counts[context, seen, 1])
        if len(context) == depth:
            return own, own
        deeper = sum(coded(c, seen)[0] for c in longer.get((context, seen), ()))
        top = max(own, deeper)
        return top + math.log((math.exp(own - top) + math.exp(deeper - top)) / 2), own

    def chance(past, seen, bit, d=0):
        context = past[len(past) - d :]
        zeros, ones = counts[context, seen, 0], counts[context, seen, 1]
        own = ((ones if bit else zeros) + 0.5) / (zeros + ones + 1)
        if d == depth:
            return own
        mixed, alone = coded(context, seen)
        share = math.exp(alone - mixed) / 2
        return share * own + (1 - share) * chance(past, seen, bit, d + 1)

    def score(text):
        data, total = b"\n" * depth + text + b"\n", 0.0
        for i in range(depth, len(data)):
            for bit in range(8):
                seen = (1 << bit) | (data[i] >> (8 - bit))
                total += math.log10(chance(data[i - depth : i], seen, data[i] >> (7 - bit) & 1))
        return total

    return score


def test_matches_the_definitions(spark, monkeypatch):
    texts = [t for t in ODD_TEXTS if t is None or len(t) < 100] + [prose(i, 12) for i in range(14)]
    docs = documents(spark, texts)
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in range(1, len(texts) + 1)}
    split = {i: "".join(c.lower() if c.isascii() else c for c in t or "").encode().split() for i, t in enumerate(texts, 1)}
    seen = Counter(w for i, own in split.items() if not held[i] for w in [*own, None])
    tokens, norm = sum(seen.values()), sum(seen.values()) + 0.1 * (len(seen) + 1)
    slow = slow_tree([b" ".join(own) for i, own in split.items() if not held[i]], 2)
    for bounded in (False, True):
        if bounded:  # most words and n-grams then meet their values in a join
            monkeypatch.setattr(context_tree, "TABLE_WORDS", 5)
            monkeypatch.setattr(context_tree, "TABLE_GRAMS", 40)
        got = context_tree.score_documents(docs, depth=2).collect()
        assert len(got) == len(texts) and any(held.values())
        for r in got:
            own = [*split[r.doc_id], None]
            assert (r.held_out, r.n_tokens, r.train_tokens) == (held[r.doc_id], len(own), tokens)
            assert r.n_known == sum(seen[w] > 0 for w in own)
            assert math.isclose(r.base_score, sum(math.log10((seen[w] + 0.1) / norm) for w in own), rel_tol=1e-9)
            assert math.isclose(r.score, slow(b" ".join(split[r.doc_id])), rel_tol=1e-5)


def test_beats_word_frequencies_on_held_out_texts(spark):
    docs = documents(spark, [prose(i, 150) for i in range(200)])
    held = [r for r in context_tree.score_documents(docs).collect() if r.held_out]
    assert held and sum(r.score for r in held) > sum(r.base_score for r in held) * 1.5
    assert all(0 < r.bits_per_byte < 4 for r in held)


def test_empty_table(spark):
    assert context_tree.score_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_texts_are_counted_across_slices(monkeypatch):
    monkeypatch.setattr(grams, "SLICE", 64)
    texts = [b"abc" * 100, b"", b"x" * 63, prose(1, 80).encode()]
    counts = grams.GramCounts(3)
    counts.add(texts)
    want = Counter(int.from_bytes((b"\n\n" + t + b"\n")[i : i + 3]) for t in texts for i in range(len(t) + 1))
    assert dict(zip(*(a.tolist() for a in counts.take()))) == want
