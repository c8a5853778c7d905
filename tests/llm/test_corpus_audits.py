"""License notices, fill-in-the-middle texts and source vocabularies against plain versions of the same rules."""

import hashlib
import random
import re
from collections import Counter

from demandseries.llm import queries
from demandseries.llm.divergence import source_divergence
from demandseries.llm.fill_middle import fill_in_middle, restored_text
from demandseries.llm.licenses import NOTICES, PHRASES, find_templates

SCHEMA = "doc_id long, text string, lang string, source string, spans int, n string, row int, term string, form int"


def frame(spark, rows):
    """Rows of id, text, language and source, with further columns whose names clash with those of the operators."""
    return spark.createDataFrame([(*row, 1, "n", 2, "t", 3) for row in rows], SCHEMA)


def odd_rows():
    draw = random.Random(3)
    words = ["mit", "license", "License", "MIT", "apache", "general", "public", "über", "Ünder", "x1", "a", "it's", "🙂 "]
    rows = [(i, " ".join(draw.choice(words) for _ in range(draw.randint(0, 60))), draw.choice(["en", "de"]),
             draw.choice(["a", "b", "c"])) for i in range(120)]
    # Made-up texts: a marker inside, line breaks, a very long text, nulls, repeated rows and ids.
    rows += [(200, "has <P> inside", "en", "a"), (201, "two\nlines\r\n\n", "en", None), (202, None, None, "a"), (203, "", "en", "b"),
             (204, "mit license " * 40_000, "en", "a"), (205, "xx" * 300_000 + ".", "de", "only"), (206, "... 12", "fr", "z"),
             (None, "MIT License", "en", "a"), (7, rows[7][1], "en", "a"), (7, "another mit license", "en", "a")]
    return rows


def test_fill_in_middle_equals_the_rule_and_can_be_restored(spark):
    rows = odd_rows()
    arranged = fill_in_middle(frame(spark, rows))
    found = arranged.select("*", restored_text(arranged.output, arranged.form).alias("restored")).collect()
    wanted = []
    for doc_id, text, *_ in rows:
        text = text or ""
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        h = [int(digest[8 * at:8 * at + 8], 16) for at in range(4)]
        start, end = sorted(n % (len(units) + 1) for n in h[:2])
        prefix, middle, suffix = ("".join(part) for part in (units[:start], units[start:end], units[end:]))
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            wanted.append((doc_id, len(units), "plain", text, None, None, text))
        elif h[3] % 100 < 20:
            wanted.append((doc_id, len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle), text))
        else:
            wanted.append((doc_id, len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle), text))
    got = [(r.doc_id, r.n, r.form, r.output, r.prefix_chars, r.middle_chars, r.restored) for r in found]
    assert sorted(got, key=str) == sorted(wanted, key=str)
    assert {row[2] for row in got} == {"plain", "spm", "psm"}
    assert fill_in_middle(frame(spark, [])).count() == 0


def test_phrases_are_found_at_every_place(spark):
    rows = odd_rows()
    found = find_templates(frame(spark, rows), PHRASES).collect()
    wanted = []
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(at, phrase) for phrase in PHRASES for at in range(len(words))
                  if words[at:at + len(phrase.split())] == phrase.split()]
        wanted.append((doc_id, len(words), sorted(places)))
    got = [(r.doc_id, r.n_words, sorted((s.first_word, s.template) for s in r.spans)) for r in found]
    assert sorted(got, key=str) == sorted(wanted, key=str)
    assert all(span.share == 1 and PHRASES[span.template] == span.label for r in found for span in r.spans)
    assert find_templates(frame(spark, []), PHRASES).count() == 0


def test_changed_notices_are_found_as_one_span(spark):
    notice = next(text for text, label in NOTICES.items() if label == "isc" and len(text) > 100)
    words = notice.split()
    changed = [*words[:10], "really", *words[10:20], "other", *words[21:]]  # one word put in, one replaced
    rows = [(1, " ".join(["before"] * 30 + changed + ["after"] * 30), "en", "a"), (2, " ".join(words[:8]), "en", "a"),
            (3, notice + " and once more " + notice, "en", "a")]
    found = {r.doc_id: r.spans for r in find_templates(frame(spark, rows), NOTICES).collect()}
    assert [(s.label, s.first_word, s.last_word) for s in found[1]] == [("isc", 30, 30 + len(re.findall(r"\w+", notice)))]
    assert 0.5 < found[1][0].share < 1
    assert found[2] == [] and [s.share for s in found[3]] == [1.0, 1.0]


def plain_divergence(rows):
    counts, documents, groups = {}, {}, set()
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups.add((lang, source))
        counts.setdefault((lang, source), Counter()).update(terms)
        documents.setdefault(lang, Counter()).update(set(terms))
    out = []
    for lang, source in groups:
        kept = [t for t, n in documents[lang].items() if n >= 3]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        own = shares(counts[lang, source])
        whole = shares(sum((counts[g] for g in groups if g[0] == lang), Counter()))
        pairs = []
        for other in (s for one, s in groups if one == lang and s != source):
            theirs = shares(counts[lang, other])
            pairs.append((-sum((own[t] - theirs[t]) ** 2 // theirs[t] for t in kept), other))
        terms = [(-((own[t] - whole[t]) ** 2 // whole[t]), t) for t in kept if counts[lang, source][t] and own[t] > whole[t]]
        for part, items in (("pair", pairs), ("term", terms)):
            ranked = sorted(items, key=lambda item: (item[0], item[1].encode()))
            out += [(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(ranked, 1)
                    if part == "pair" or rank <= 200]
    return sorted(out)


def test_source_divergence_equals_sums_term_by_term(spark):
    draw = random.Random(8)
    rows = odd_rows() + [(1000 + i, " ".join(f"{'' if draw.random() < .5 else 'T'}{chr(97 + int(draw.expovariate(.2)) % 26)}"
                                             f"{chr(97 + draw.randrange(26))}{chr(97 + draw.randrange(4))}"
                                             for _ in range(draw.randint(1, 90))), "en", draw.choice("abcd")) for i in range(400)]
    got = sorted(tuple(r) for r in source_divergence(frame(spark, rows)).collect())
    assert got == plain_divergence(rows)
    assert source_divergence(frame(spark, [])).count() == 0


def test_queries_return_one_row_per_document(spark, sf0001):
    n = queries.corpus_table(spark, sf0001, "documents").count()
    licenses = queries.license_labels(spark, sf0001).collect()
    texts = queries.fill_in_middle_texts(spark, sf0001).collect()
    assert len(licenses) == len(texts) == n
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) for r in licenses)
    assert all((r.n_base > 0) == (r.first_word is not None) and 0 <= r.score <= 1 for r in licenses)
