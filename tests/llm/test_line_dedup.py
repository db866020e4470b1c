"""Line dedup against a brute-force search for repeated runs."""

from __future__ import annotations

from strata.llm.line_dedup import count_words, dedup_lines
from tests.llm.conftest import documents, words


def expected(texts, least):
    """Delete every line covered by a run of ``least`` words or more that occurs earlier, but none of that first occurrence."""
    corpus = sorted({x for x in texts if x[1]})
    lines = {x: x[1].split("\n") for x in corpus}
    seen, gone = {}, {x: set() for x in corpus}
    weigh = [(x, i, j) for x in corpus for i in range(len(lines[x])) for j in range(i + 1, len(lines[x]) + 1)
             if sum(line.count(" ") + 1 for line in lines[x][i:j]) >= least]
    for x, i, j in weigh:
        run = tuple(lines[x][i:j])
        first, at = seen.setdefault(run, (x, i))
        if (first, at) != (x, i):
            gone[x].update(range(max(i, at + j - i) if first == x else i, j))
    return {x: "\n".join(line for i, line in enumerate(lines[x]) if i not in gone[x]) for x in corpus}


def test_deletes_what_brute_force_deletes(spark, rng):
    pool = [" ".join(words(rng, rng.randrange(1, 9))) for _ in range(12)]
    passages = ["\n".join(rng.choice(pool) for _ in range(rng.randrange(1, 12))) for _ in range(5)]
    texts = [(i, "\n".join(rng.choice([*passages, *pool, "", f"unique {i}"]) for _ in range(rng.randrange(1, 7))))
             for i in range(60)]
    kept = {(r.row.doc_id, r.row.text): r.kept for r in dedup_lines(documents(spark, texts), 10).collect()}
    want = expected(texts, 10)
    assert {x: kept[x] for x in want} == want
    assert sum(kept[x] != x[1] for x in want) > 20


def test_the_first_of_overlapping_copies_stays_whole(spark):
    ten = " ".join("abcdefghij")
    texts = [(1, "\n".join([ten] * 12)), (2, "\n".join([ten] * 3)), (3, "\n".join(["x " + ten, "y " + ten] * 7))]
    kept = {r.row.doc_id: r.kept.count("\n") + 1 for r in dedup_lines(documents(spark, texts)).collect()}
    assert kept == {1: 5, 2: 3, 3: 5}


def test_words_are_counted_in_every_script():
    assert [count_words(x) for x in ("", "a b", "a\tb  c", "über das", "你好 世界", "word 你好")] == [1, 2, 3, 2, 4, 3]


def test_odd_rows(spark):
    passage = " ".join(f"p{i}" for i in range(55))
    texts = [(None, passage), (1, passage), (1, passage), (2, None), (3, ""), (4, "short\nshort"),
             (5, f"own line\n{passage}\nlast")]
    docs = documents(spark, texts, extra="seq runs kept row")
    rows = dedup_lines(docs)
    assert rows.select("row.*").columns == docs.columns
    kept = sorted(((r.row.doc_id, r.kept) for r in rows.collect()), key=str)
    assert kept == sorted([(None, passage), (1, ""), (1, ""), (2, None), (3, ""), (4, "short\nshort"),
                           (5, "own line\nlast")], key=str)
    assert dedup_lines(docs.limit(0)).count() == 0
