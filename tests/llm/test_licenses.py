import re

from basketflow.llm import licenses
from tests.llm.rows import ODD_TEXTS, SCHEMA, documents, prose


def brute_phrases(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)
    found = []
    for phrase, label in licenses.PHRASES.items():
        own = phrase.split()
        found += [(i, label) for i in range(len(words)) if words[i : i + len(own)] == own]
    return len(words), sorted(found)


def test_phrases_match_brute_force(spark):
    texts = ODD_TEXTS + [
        "MIT License mit-license; the MIT license license", "GNU gnu general public general public license",
        "cc by-nc cc cc by by", "apache\n(license) éapache license", "under the GNU General Public License of the apache license",
        *licenses.TEMPLATES.values(),
    ]
    got = {r.doc_id: r for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    for i, text in enumerate(texts, 1):
        assert (got[i].n_words, sorted((p.first_word, p.label) for p in got[i].phrases)) == brute_phrases(text)


def test_quoted_notices_are_found_and_prose_is_not(spark):
    texts, want = [], []
    for label, notice in licenses.TEMPLATES.items():
        words = notice.split()
        words[len(words) // 2] = "[changed]"
        texts.append(f"{prose(len(texts), 40)}\n{' '.join(words).upper()}\n{prose(99, 30)}")
        want.append(label)
    texts += [prose(i, 300) for i in range(20)] + ["in the software and of the license and this permission to any person"]
    got = {r.doc_id: r.spans for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    for i, label in enumerate(want, 1):
        own = next(s for s in got[i] if s.label == label)
        assert own.covered > 0.8 and abs(own.first_word - 40) <= 1
    assert not any(got[i] for i in range(len(want) + 1, len(texts) + 1))
    assert licenses.scan_licenses(spark.createDataFrame([], SCHEMA)).count() == 0


def test_automaton_gives_the_longest_known_run():
    sequences = [[1, 2, 3, 1, 2, 4], [2, 3, 3, 1], [1, 2, 3, 1, 2, 4, 4]]
    known = {tuple(s[i:j]) for s in sequences for i in range(len(s)) for j in range(i + 1, len(s) + 1)}
    text = [1, 2, 3, 3, 1, 2, 4, None, 4, 4, 2, 3, 1, 2, 2, 9 % 5, 1]
    found = {p: n for p, _, n in licenses.SuffixAutomaton(sequences).follow(text)}
    for end in range(len(text)):
        longest = max((n for n in range(end + 2) if n and tuple(text[end + 1 - n : end + 1]) in known), default=0)
        assert found.get(end, 0) == longest
