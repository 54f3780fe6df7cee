import random
import re
import time

from basketflow.llm import secrets
from tests.llm.rows import ODD_TEXTS, SCHEMA, documents, prose

# All credentials below are made up for the test.
RNG = random.Random(4)


def hexes(n=40):
    return "".join(RNG.choices("0123456789abcdef", k=n))


def brute_force(text):
    text = text or ""
    patterns = {
        "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        "access": (r"AKIA[A-Z0-9]+", 0, 20),
        "hex": (r"[0-9a-f]+", 0, 24),
    }
    found = []
    for order, (kind, (pattern, group, least)) in enumerate(patterns.items()):
        flags = re.ASCII | (re.IGNORECASE if kind == "assign" else 0)
        found += [(m.start(), order, kind, m.end()) for m in re.finditer(pattern, text, flags) if len(m[group]) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_patterns_match_brute_force(spark):
    texts = ODD_TEXTS + [
        f'é token = "{hexes()}" end', "secret: token: abcdefgh", "PassWord='x12' api_key:abc.def", f"AKIA{'Q7' * 9} AKIAQ AKIAAKIA{'Z' * 20}",
        f"ß{hexes(23)} {hexes(24)}g{hexes(30)}", "apikey = = secret==aa=token=", f"\U0001f600passwd:{hexes(60)}", "Key toKen=abcdefgh",
    ]
    for r in secrets.find_secrets(documents(spark, texts)).collect():
        got = [(s.kind, s.start, s.end) for s in r.spans if not s.learned]
        assert got == brute_force(texts[r.doc_id - 1])


def test_learned_formats_find_what_no_pattern_matches(spark):
    known = [f'{prose(i, 20)} token = "{hexes().upper()}" {prose(i + 1, 9)}' for i in range(200)]
    hidden = [f"{prose(i, 20)} see {hexes().upper()} there" for i in range(30)]
    clean = [f"{prose(i, 200)} 1234567812345678 {'x' * 40} {'Ab-cd' * 8} https://example.org/a/b" for i in range(30)]
    got = {r.doc_id: r.spans for r in secrets.find_secrets(documents(spark, known + hidden + clean)).collect()}
    learned = [any(s.learned for s in got[i]) for i in range(1, 261)]
    assert not any(learned[:200]) and sum(learned[200:230]) >= 28 and not any(learned[230:])
    assert secrets.find_secrets(spark.createDataFrame([], SCHEMA)).count() == 0


LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"


def web_token():
    """A made-up signed web token, whose parts vary in length."""
    return ".".join(["eyJ" + "".join(RNG.choices(LETTERS, k=RNG.randrange(17, 60))), *("".join(RNG.choices(LETTERS, k=n)) for n in (RNG.randrange(30, 200), 43))])


def test_credentials_of_varying_length(spark):
    texts = [f"{prose(i, 20)} token={web_token()} {prose(i + 1, 9)}" for i in range(500)]
    texts += [f"{prose(i, 20)} {web_token()} {prose(i + 1, 9)}" for i in range(200)]
    found = {r.doc_id: any(s.learned for s in r.spans) for r in secrets.find_secrets(documents(spark, texts)).collect()}
    assert not any(found[i] for i in range(1, 501)) and sum(found[i] for i in range(501, 701)) >= 190


def test_learned_spans_match_a_plain_search(spark):
    texts = [f"é {hexes().upper()} token: {hexes().upper()} {hexes(30)} x{hexes(30)}y {hexes().upper()}, {prose(i, 9)}" for i in range(120)]
    docs = documents(spark, texts)
    formats = secrets.learn_formats(docs)
    for r in secrets.find_secrets(docs).collect():
        text, want = texts[r.doc_id - 1], []
        base = brute_force(text)
        for m in re.finditer(r"[A-Za-z0-9+/_.=-]{6,}", text):
            shape = "".join(
                "0" if c.isdigit() else "a" if c in "abcdef" else "A" if c in "ABCDEF" else "g" if c.islower() else "G" if c.isupper() else c
                for c in m[0]
            )
            kind = secrets.recognise(formats, shape.encode())
            if kind is not None and not any(s < m.end() and m.start() < e for _, s, e in base):
                want.append((secrets.KINDS[kind], m.start(), m.end()))
        assert [(s.kind, s.start, s.end) for s in r.spans if s.learned] == want
    assert want


def test_inference_leaves_no_state_uncompared():
    examples = [(web_token() if i % 2 else hexes()).encode() for i in range(300)]
    automaton = secrets.FormatAutomaton(examples)
    reached, todo = {0}, [0]
    while todo:
        for to in automaton.next[todo.pop()].values():
            if to not in reached:
                reached.add(to)
                todo.append(to)
    kept = sorted(reached)
    assert len(kept) < 100
    new = [(web_token() if i % 2 else hexes()).encode().translate(secrets._CLASSES) for i in range(500)]
    assert sum(automaton.accepts(shape) for shape in new) >= 450


def test_time_grows_with_the_text():
    def seconds(n):
        text = " ".join(f"token={hexes()} {hexes().upper()}Z" for _ in range(n)).encode()
        start = time.perf_counter()
        assert sum(1 for _ in secrets._free_tokens(text, secrets.base_spans(text))) > 0.99 * n
        return time.perf_counter() - start

    seconds(1000)
    assert seconds(40_000) < 8 * seconds(10_000)
