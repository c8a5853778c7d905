"""Line dedup against a brute-force comparison of all lines."""

import random

from demandseries.llm.lines import deduplicate_lines

SCHEMA = "doc_id long, text string, repeats string"


def within_one_edit(a, b):
    if a == b:
        return True
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def expected(docs, min_chars=20, near_min_words=10):
    earlier, out = [], {}
    for doc_id, text in docs:
        kept = []
        for line in text.split("\n"):
            words = line.split()
            if len(line.strip()) < min_chars:
                kept.append(line)
                continue
            near = any(line.strip() == other.strip() or (
                min(len(words), len(other.split())) >= near_min_words and within_one_edit(words, other.split()))
                for other in earlier)
            if not near:
                earlier.append(line)
                kept.append(line)
        out[doc_id] = "\n".join(kept)
    return out


def test_equals_brute_force(spark):
    # Made-up lines over few words, so that many are one or two edits apart.
    draw = random.Random(3)
    bases = [[draw.choice("alpha beta gamma delta".split()) for _ in range(draw.randint(9, 14))] for _ in range(12)]

    def line():
        words = list(draw.choice(bases))
        for _ in range(draw.choice([0, 1, 1, 2])):
            at, edit = draw.randrange(len(words)), draw.choice("rid")
            words[at:at + (edit != "i")] = [] if edit == "d" else [draw.choice(["alpha", "omega", "beta"])]
        return " ".join(words)

    docs = [(i, "\n".join(line() for _ in range(draw.randint(1, 6)))) for i in range(60)]
    frame = spark.createDataFrame([(i, t, None) for i, t in docs], SCHEMA)
    found = {r["doc_id"]: r["text"] for r in deduplicate_lines(frame).collect()}
    assert found == expected(docs)


def test_odd_rows(spark):
    line = "one line that is long enough to be compared with others"
    rows = [(1, line + "\nok", "x"), (1, line + "\nok", "x"), (2, None, None), (3, "", None),
            (4, "ok\n  " + line + "  \n", None), (None, "a row without an id and without any repeats", None)]
    found = {(r["doc_id"], r["text"]) for r in deduplicate_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {(1, line + "\nok"), (2, None), (3, ""), (4, "ok\n"), (None, rows[5][1])}


def test_empty_table(spark):
    assert deduplicate_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_removed_line_removes_no_other(spark):
    words, docs = "one two three four five six seven eight nine ten eleven twelve".split(), []
    for at in range(7):  # each line differs from the one before in one word
        docs.append((at, " ".join(words)))
        words[at] = "changed"
    found = deduplicate_lines(spark.createDataFrame([(*doc, None) for doc in docs], SCHEMA)).collect()
    assert {r["doc_id"]: r["text"] for r in found} == expected(docs)
    assert [at for at, text in expected(docs).items() if text] == [0, 2, 4, 6]
