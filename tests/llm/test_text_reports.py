"""The reports over whole tables, compared with plain Python over the same rows."""

import hashlib
import os
import re
from collections import defaultdict

import pytest
import xxhash

from ridgeline.llm import decontamination, nearest, pages, personal_data, simhash, substrings, urls
from ridgeline.session import read_table

FOLDERS = ["sf0.001", "odd"]
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(params=FOLDERS)
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip("no such tables")
    return folder


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_benchmark_passages(spark, tables):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER))

    windows = defaultdict(set)
    for item, text in read_table(spark, tables, "benchmark").select("item_id", "text").collect():
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i : i + 10])].add(None if item is None else str(item))
    expected = []
    sizes = {len(w) for w in windows}
    for doc_id, text in read_table(spark, tables, "documents").select("doc_id", "text").collect():
        w, hit, items = words(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if (found := windows.get(tuple(w[i : i + n]))) is not None:
                    hit.update(range(i, i + n))
                    items |= found
        items.discard(None)
        expected.append((doc_id, len(w), len(hit), len(items), sha(",".join(sorted(items))), bool(hit)))
    found = decontamination.contamination_report(spark, tables)
    assert rows_of(found, "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == sorted(expected, key=repr)


def test_simhash_groups(spark, tables):
    def fingerprint(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
        shingles = [" ".join(w[i : i + 4]) for i in range(max(1, len(w) - 3))] if w else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    docs = [(i, fingerprint(text)) for i, text in read_table(spark, tables, "documents").select("doc_id", "text").collect()]
    group = {f: f for _, f in docs}

    def root(f):
        while group[f] != f:
            f = group[f]
        return f

    prints = sorted(group)
    for i, a in enumerate(prints):
        for b in prints[:i]:
            if (a ^ b).bit_count() <= 4:
                group[root(a)] = root(b)
    least = {}
    for doc_id, f in docs:
        if doc_id is not None:
            least[root(f)] = min(doc_id, least.get(root(f), doc_id))
    expected = [(i, f"{f:016x}", least.get(root(f))) for i, f in docs]
    assert rows_of(simhash.near_duplicate_report(spark, tables), "doc_id", "fingerprint", "component_id") == sorted(expected, key=repr)


def test_repeated_substrings(spark, tables):
    docs = [(i, (text or "").encode()) for i, text in read_table(spark, tables, "documents").select("doc_id", "text").collect()]
    ids = [i for i, _ in docs]
    once = {i for i in ids if ids.count(i) == 1}
    seen, expected = set(), []
    for doc_id, data in sorted(docs, key=lambda d: (d[0] is not None, d[0] or 0)):
        if doc_id not in once:
            continue
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected.append((doc_id, len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()))
    found = substrings.repeated_substring_report(spark, tables)
    assert spark.sql("SHOW TABLES").isEmpty()
    if len(once) < len(docs):  # rows with one id have no stated order, so here only the sizes are compared
        assert found.count() == len(docs)
        return
    assert rows_of(found, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == sorted(expected, key=repr)


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


BASE = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) <= 255 for x in s.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(d := re.sub("[^0-9]", "", s)) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(re.sub("[^0-9]", "", s)) <= 15),
}


def personal(text: str) -> list[str]:
    return [f"{kind}:{m.start()}:{m.end()}" for kind, (pattern, check) in BASE.items() for m in re.finditer(pattern, text) if check(m[0])]


def test_personal_data(spark, tables):
    expected = []
    for doc_id, text in read_table(spark, tables, "documents").select("doc_id", "text").collect():
        spans = personal(text or "")
        expected.append((doc_id, *(sum(s.startswith(kind) for s in spans) for kind in BASE), sha(",".join(spans))))
    found = personal_data.personal_data_report(spark, tables)
    assert rows_of(found, "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256") == sorted(expected, key=repr)


# invented values that only look like personal data
@pytest.mark.parametrize(
    "text",
    [
        "a@b@c.de x.y+z@a-b.c.d. .@-.-",
        "1.2.3.4.5.6.7.8 256.1.1.1.1 0001.02.3.255 1.2.3",
        "4111 1111-1111 1111 4111111111111111 41111111111111112 4111  1111",
        "+49 (30) 1234-567 +1 +12 +1234567890123456 ++49 301 234 56 78-",
        "\U0001f600 a@b.c é+49 301234567 😀 1.1.1.1",
        "",
        "1" * 5000 + " " + "a" * 5000 + "@" + "b." * 3000,
    ],
)
def test_personal_data_of_odd_texts(spark, text):
    found = personal_data.personal_data(spark.createDataFrame([(text, 1)], "text string, start int"), "found").select("found.*").first()
    kinds = [f"{kind}:{s['start']}:{s['end']}" for kind in BASE for s in found[kind]]
    assert kinds == personal(text)


RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]


def test_urls(spark, tables):
    found = urls.url_report(spark, tables)
    table = {r["page_id"]: r["url"] for r in read_table(spark, tables, "pages").select("page_id", "url").collect()}
    rows = found.collect()
    assert len(rows) == read_table(spark, tables, "pages").count()
    for r in rows:
        if list(table).count(r["page_id"]) != 1 or tables.endswith("odd"):
            continue
        rest = (table[r["page_id"]] or "").partition("://")[2]
        host = re.split(r"[/?#]", rest)[0]
        path = re.split(r"[?#]", rest[len(host) :])[0]
        host = host.translate(UPPER)
        fits = [x for x in RULES if f".{host}".endswith("." + x[0]) and path.startswith(x[1])]
        best = max(fits, key=lambda x: len(x[0] + x[1]), default=None)
        assert (r["host"], r["path"], r["rule"]) == (host, path, best and best[0] + best[1])
        assert r["verdict"] == best[2] if best else r["verdict"] in ("allow", "block")


def test_main_texts(spark, tables):
    found = pages.main_text_report(spark, tables).collect()
    given = {r["page_id"]: r["html"] or "" for r in read_table(spark, tables, "pages").select("page_id", "html").collect()}
    assert len(found) == read_table(spark, tables, "pages").count()
    for r in found:
        assert r["n_chars"] == len(r["text"])
        assert not re.search(r"<|track\(|margin:0|\s\s", re.sub(r"\n", "|", r["text"])) or "&lt;" in given[r["page_id"]]


def test_copies_of_a_page_keep_their_text(spark):
    words = " ".join(f"word{i}" for i in range(30))
    marked = [("http://a.example/1", f"<article><p>{words}</p></article>")] * 20
    unmarked = [("http://b.example/1", f"<p>{words}</p>")] * 2
    found = pages.with_main_text(spark.createDataFrame(marked + unmarked, "url string, html string"), "text").collect()
    assert [r["text"] for r in found] == [words] * 22


def test_nearest_codes(spark, tables):
    vectors = [(r[0], sum((x or 0) > 0 and 1 << i for i, x in enumerate(r[1]))) for r in read_table(spark, tables, "embeddings").select("vec_id", "embedding").collect() if r[0] is not None and r[1]]
    expected = []
    for query, code in vectors:
        if query % 20 == 0:
            closest = sorted(((code ^ other).bit_count(), i) for i, other in vectors)[:10]
            expected += [(query, distance) for distance, _ in closest]
    found = nearest.nearest_report(spark, tables)
    if len({i for i, _ in vectors}) == len(vectors):
        assert rows_of(found, "query_id", "distance") == sorted(expected, key=repr)


def test_nearest_codes_far_from_every_query(spark):
    stored = spark.createDataFrame([(1, bytearray(b"\xff" * 8)), (2, bytearray(b"\xff" * 7 + b"\x0f")), (3, None)], "id bigint, code binary")
    queries = spark.createDataFrame([(7, bytearray(8)), (None, bytearray(8))], "id bigint, code binary")
    assert [tuple(r) for r in nearest.nearest(stored, queries).orderBy("rank").collect()] == [(7, 1, 2, 60), (7, 2, 1, 64)]
