"""Repeated runs of lines, compared with a plain search over all runs."""

import random

from ridgeline.llm.lines import without_repeated_lines


def repeated(docs: list[tuple], min_words: int) -> dict:
    """Per document the numbers of its lines that lie in an earlier run of enough words."""
    seen, found = set(), {}
    for doc_id, text in sorted(docs):
        lines = [(i, line.strip(" "), len(line.split())) for i, line in enumerate((text or "").split("\n")) if line.split()]
        gone = set()
        for first in range(len(lines)):
            for last in range(first, len(lines)):
                run = lines[first : last + 1]
                if sum(n for *_, n in run) >= min_words:
                    content = tuple(line for _, line, _ in run)
                    if content in seen:
                        gone.update(range(run[0][0], run[-1][0] + 1))
                    seen.add(content)
        found[doc_id] = gone
    return found


def test_runs_of_lines(spark):
    choose = random.Random(5)
    stock = ["a", "b c", "d e f g h", " i j k l m n o", "", "p q r s t u v w x y", "z"]
    docs = [(i, "\n".join(choose.choices(stock, k=choose.randint(0, 12)))) for i in range(60)]
    gone = repeated(docs, 12)
    assert any(gone.values())
    found = without_repeated_lines(spark.createDataFrame(docs, "doc_id bigint, text string"), "removed", min_words=12).collect()
    assert len(found) == len(docs)
    texts = dict(docs)
    for r in found:
        assert {i for a, b in r["removed"] for i in range(a, b + 1)} == gone[r["doc_id"]]
        assert r["text"] == "\n".join(line for i, line in enumerate(texts[r["doc_id"]].split("\n")) if i not in gone[r["doc_id"]])


def test_a_short_last_line_goes_with_its_run(spark):
    long, other = "one two three four five six", "seven eight nine ten eleven twelve"
    docs = spark.createDataFrame([(1, f"{long}\n{other}\nthe end"), (2, f"start\n{long}\n{other}\nthe end\nmore")], "doc_id bigint, text string")
    found = without_repeated_lines(docs, "removed", min_words=10)
    assert [r["text"] for r in found.orderBy("doc_id").collect()] == [f"{long}\n{other}\nthe end", "start\nmore"]


def test_a_short_line_in_many_documents(spark):
    line = "all rights reserved by us"
    docs = spark.createDataFrame([(i, f"first{i} of its own\n{line}\nlast{i} of its own") for i in range(40)], "doc_id bigint, text string")
    found = without_repeated_lines(docs, "removed").orderBy("doc_id").collect()
    assert [r["doc_id"] for r in found if line in r["text"]] == [0]
    assert all(r["text"] == f"first{r['doc_id']} of its own\nlast{r['doc_id']} of its own" for r in found[1:])


def test_odd_rows(spark):
    text = " ".join(["word"] * 30)
    rows = [(None, None, "x"), (None, text, "x"), (1, "", "x"), (1, text, "x"), (1, text, "x"), (2, text + "\n" + text, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, _removed string")
    found = sorted(((r["doc_id"], r["text"]) for r in without_repeated_lines(docs, "gone").collect()), key=repr)
    assert found == sorted([(None, None), (None, text), (1, ""), (1, ""), (1, ""), (2, "")], key=repr)
    assert without_repeated_lines(docs.limit(0), "gone").count() == 0
