"""The corpus operators against plain Python on small tables made up for the tests."""

import collections
import hashlib
import math
import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rollmill.llm import (
    bpe,
    exact_dedup,
    line_dedup,
    near_dedup,
    packing,
    passage_dedup,
    secrets,
    shingles,
    substring_dedup,
    toxicity,
    vector_search,
)

WORDS = [a + b + c for a in "bdfgklmn" for b in "aeiou" for c in ("n", "r", "st")]
SCHEMA = "doc_id long, text string, n_lines string, row long, kept string"


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def texts() -> list[tuple]:
    """Copies, near copies, a shared passage, shared lines, and odd rows."""
    base, passage = prose(1, 200), prose(2, 60)
    rows = [(i, f"{prose(10 + i, 50)}\n Terms Apply \n{prose(90 + i, 20)}") for i in range(12)]
    rows += [(20, base), (21, base.upper()), (22, base), (23, base.replace(" ", "  ") + " end")]
    rows += [(30, f"{prose(3, 40)} {passage} {prose(4, 40)}"), (31, f"{prose(5, 33)} {passage}. {prose(6, 50)}é")]
    rows += [(40, None), (41, ""), (42, "\n\n"), (43, "!?"), (44, "Ünïcode ΣΑΣ 日本語"), (None, "no id"), (45, "ab" * 3000)]
    return rows + [(46, "same row"), (46, "same row"), (47, prose(7, 20000))]


@pytest.fixture(scope="module")
def docs(spark):
    # The further columns have names that the operators use themselves.
    return spark.createDataFrame([(i, t, "x", 7, None) for i, t in texts()], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def folded(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def test_exact_dedup_keeps_one_row_per_text_and_remembers_earlier_runs(spark, docs, empty):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs.write.parquet(f"{folder}/documents")
    state = f"{folder}/state"
    rows = exact_dedup.deduplicate(spark, f"{folder}/documents", state).collect()
    groups = collections.defaultdict(list)
    for i, t in texts():
        groups[folded(t)].append(i)
    want = collections.Counter(
        (i, max((x for x in groups[folded(t)] if x is not None), default=None), len(groups[folded(t)]), sha(folded(t)))
        for i, t in texts()
    )
    assert collections.Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows) == want
    assert sum(r.kept for r in rows) == len(groups)
    earlier = os.listdir(f"{folder}/documents")
    spark.createDataFrame([(99, prose(1, 200), "x", 7, None)], SCHEMA).write.mode("append").parquet(f"{folder}/documents")
    # A file may arrive long after it was written.
    for name in os.listdir(f"{folder}/documents"):
        if name not in earlier and not name.startswith((".", "_")):
            os.utime(f"{folder}/documents/{name}", (1e9, 1e9))
    again = exact_dedup.deduplicate(spark, f"{folder}/documents", state)
    assert again.count() == len(texts()) + 1
    row = again.filter("doc_id = 20").first()
    assert (row.keep_id, row.group_size) == (99, 4)
    empty.write.parquet(f"{folder}/none")
    assert exact_dedup.deduplicate(spark, f"{folder}/none").count() == 0


def test_line_dedup_matches_plain_counting(docs, empty):
    space, counts = line_dedup.WHITE_SPACE, collections.Counter()
    for _, t in texts():
        counts.update({folded(line).strip(space) for line in (t or "").split("\n")})
    want = collections.Counter()
    for i, t in texts():
        lines = (t or "").split("\n")
        left = [x for x in lines if not folded(x).strip(space) or counts[folded(x).strip(space)] < 10]
        want[i, "\n".join(left), len(lines), len(lines) - len(left)] += 1
    got = line_dedup.drop_common_lines(docs)
    assert collections.Counter(map(tuple, got.select("doc_id", "text", "n_lines", "n_dropped").collect())) == want
    assert got.filter("row != 7").count() == 0
    assert line_dedup.drop_common_lines(empty).count() == 0


def test_copies_of_a_text_keep_their_lines(spark):
    lines = "one of a kind\nso is this"
    rows = [(k, lines) for k in range(12)] + [(20 + k, f"terms apply\n{prose(k, 9)}") for k in range(12)]
    family = "\n".join(prose(70 + k, 20) for k in range(12))
    rows += [(50 + k, f"{family}\n{prose(90 + k, 4)}") for k in range(12)]
    stage = corpus_pipeline.drop_common_lines(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert {r.doc_id: r.text for r in stage.collect()} == {k: t.removeprefix("terms apply\n") for k, t in rows}


def test_secrets_are_found_and_weak_parts_need_a_partner(spark, empty):
    # Credentials made up for this test.
    rows = [
        (1, "é password: 'abcdefghijkl99' end", ["assign"]),
        (2, "AKIAABCDEFGHIJKLMN and " + "0f" * 10, ["access", "hex"]),
        (3, "password: short1", []),
        (4, "user = anna password: short1", ["account", "short"]),
        (5, "user = anna" + " x" * 400 + " password: short1", []),
        (6, "token=abc=secret : abcdefghijklmnop", ["assign"]),
        (7, None, []),
    ]
    found = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    spans = {r.doc_id: [s.kind for s in r.spans] for r in secrets.find_secrets(found).collect()}
    assert {i: kinds for i, _, kinds in rows if i != 6} == {i: k for i, k in spans.items() if i != 6}
    masked = {r.doc_id: r.text for r in secrets.redact(found).collect()}
    assert masked[1] == "é [SECRET]' end" and masked[3] == rows[2][1] and masked[7] is None
    assert secrets.redact(empty).columns == empty.columns and secrets.redact(empty).count() == 0


def test_near_copies_share_a_group(docs, empty):
    groups = {r.doc_id: r.group_id for r in near_dedup.group_documents(docs).collect()}
    assert {groups[i] for i in (20, 21, 22, 23)} == {20}
    assert groups[40] == groups[41] == 40 and groups[43] == 43 and groups[30] == 30 and groups[31] == 31
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({t for t in groups.values()})
    assert near_dedup.drop_near_duplicates(empty).count() == 0


def test_pairs_are_found_among_many_texts_on_one_template(spark, monkeypatch):
    rng, template = np.random.default_rng(9), prose(50, 254).split()
    # Letters with 12 slots and 6 choices for each. Those that differ in 6 slots or more are under 0.8.
    fillings = rng.integers(0, 6, (1, 12))
    while len(fillings) < 400:
        filling = rng.integers(0, 6, 12)
        if ((fillings != filling).sum(axis=1) >= 7).all():
            fillings = np.vstack([fillings, filling])
    # Each of the last ones differs from one of the first in two slots.
    twins = fillings[:200].copy()
    twins[:, :2] = (twins[:, :2] + 1) % 6
    fillings = np.vstack([fillings, twins])
    letters = [[f"slot{at}x{f[at // 20]}" if at % 20 == 10 and at < 240 else w for at, w in enumerate(template)] for f in fillings]
    table = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(letters)], "doc_id long, text string")
    # A slot changes 5 of 250 shingles, so up to 5 slots leave 0.8 or more.
    want = np.arange(len(fillings))
    for b, filling in enumerate(fillings):
        for a in np.flatnonzero((fillings[:b] != filling).sum(axis=1) <= 5):
            want[(want == want[a]) | (want == want[b])] = min(want[a], want[b])
    assert len(set(want)) > 100
    monkeypatch.setattr(near_dedup, "BLOCK", 150)
    assert {r.doc_id: r.group_id for r in near_dedup.group_documents(table).collect()} == dict(enumerate(want.tolist()))


def test_signatures_estimate_weighted_similarity_without_bias():
    rng = np.random.default_rng(5)
    counts = rng.integers(1, 6, 200)
    others = np.maximum(counts + rng.integers(-2, 2, 200), 0)
    true = np.minimum(counts, others).sum() / np.maximum(counts, others).sum()
    items = [shingles.mix(np.arange(200, dtype=np.uint64) + np.uint64(1000 * k)) for k in range(80)]
    a, b = (near_dedup.bag_minhash([np.repeat(x, c) for x in items]) for c in (counts, others))
    assert abs((a == b).mean() - true) < 0.03


def test_packing_places_every_byte_once(docs, empty):
    rows = packing.pack_texts(docs).collect()
    assert all(r.used == len(r.content) <= r.capacity for r in rows)
    smaller = {8192: 4096, 4096: 2048, 2048: 0}
    assert all(r.used > smaller[r.capacity] for r in rows)
    want = collections.Counter()
    for _, t in texts():
        want.update((t or "").encode())
    assert collections.Counter(b for r in rows for b in r.content) == want
    placed = collections.defaultdict(int)
    for r in packing.pack_documents(docs).collect():
        for p in r.pieces:
            placed[p.doc_id] += p.length
    assert placed[47] == len(texts()[-1][1]) and placed[46] == 2 * len("same row")
    assert packing.pack_documents(empty).count() == 0


def test_a_few_short_pieces_do_not_decide_for_many_long_ones():
    counts = {1104: 7000, **{length: 1 for length in range(16, 960, 16)}}
    used = collections.Counter()
    plan = packing.plan_packing(counts, packing.COSTS)
    ends = [*plan[1:].tolist(), [0, 0, 0]]
    for (length, rank, first), (following, end, _) in zip(plan.tolist(), ends):
        for k in range((end if following == length else counts[length]) - rank):
            used[first + k] += length
    assert sum(used.values()) == sum(n * k for n, k in counts.items())
    space = sum(min(size for size in packing.COSTS if size >= u) for u in used.values())
    assert sum(used.values()) > 0.93 * space


def test_chunks_follow_their_content():
    data, more = prose(8, 3000).encode(), b"an insertion "
    chunks = lambda d: {d[a:b] for a, b in zip([0, *passage_dedup.cut(d)], passage_dedup.cut(d))}
    assert b"".join(data[a:b] for a, b in zip([0, *passage_dedup.cut(data)], passage_dedup.cut(data))) == data
    assert len(chunks(data) - chunks(data[:5000] + more + data[5000:])) <= 4


def test_repeated_passages_go_and_the_rest_stays(docs, empty):
    passage = prose(2, 60)
    rows = {r.doc_id: r.text for r in passage_dedup.drop_repeated_passages(docs).collect()}
    assert rows[30] == texts()[16][1]
    assert len(rows[31]) < len(texts()[17][1]) - len(passage) / 2 and rows[31].startswith(prose(5, 33))
    assert rows[0] == texts()[0][1] and rows[40] is None
    assert passage_dedup.drop_repeated_passages(empty).count() == 0


def test_shared_passages_of_fifty_words_are_found_whole(spark):
    passages = [prose(1000 + k, 50 + k % 11) for k in range(300)]
    rows = [(k, f"{prose(2000 + k, 30 + k % 7)} {p} {prose(3000 + k, 40)}") for k, p in enumerate(passages)]
    rows += [(1000 + k, f"{prose(4000 + k, 35 + k % 5)} {p} {prose(5000 + k, 30)}") for k, p in enumerate(passages)]
    found = passage_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    spans = {r.doc_id: r.passages for r in found}
    whole = 0
    for k, p in enumerate(passages):
        start = rows[300 + k][1].index(p)
        assert not spans[k]
        whole += any(s.start <= start and s.end >= start + len(p) for s in spans[1000 + k])
    assert whole >= 0.98 * len(passages)


def test_substring_dedup_matches_brute_force(docs, empty):
    seen: dict[bytes, int] = {}
    want = collections.Counter()
    for i, t in sorted(texts(), key=lambda r: (r[0] is None, r[0] or 0)):
        data = (t or "").encode()
        gone = set()
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone.update(range(at, at + 100))
            seen.setdefault(data[at : at + 100], i)
        want[i, len(gone), sum(1 for g in gone if g - 1 not in gone), bytes(b for k, b in enumerate(data) if k not in gone)] += 1
    got = substring_dedup.drop_repeated_strings(docs)
    assert collections.Counter((r.doc_id, r.n_removed, r.n_spans, bytes(r.kept_bytes)) for r in got.collect()) == want
    assert substring_dedup.drop_repeated_strings(empty).count() == 0


def test_repeated_rows_do_not_repeat_each_other(spark):
    text, other = prose(60, 90), f"{prose(61, 30)} {prose(60, 90)} {prose(62, 30)}"
    table = spark.createDataFrame([(1, text), (1, text), (2, other), (2, other)], "doc_id long, text string")
    rows = substring_dedup.drop_repeated_strings(table).collect()
    left = collections.Counter((r.doc_id, bytes(r.kept_bytes)) for r in rows)
    assert left[1, text.encode()] == 2
    assert sorted(left.values()) == [2, 2] and all(r.n_removed >= len(text) for r in rows if r.doc_id == 2)


def test_strings_of_crowded_markers_are_dealt_out(spark, monkeypatch):
    # Many different blocks around one common phrase, and some that repeat.
    phrase = "a phrase that many documents share, word for word"
    rows = [(k, f"{prose(7000 + k % 150, 12)} {phrase} {prose(8000 + k % 150, 12)}") for k in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    whole = {tuple(r) for r in substring_dedup.drop_repeated_strings(table).drop("text").collect()}
    monkeypatch.setattr(substring_dedup, "BLOCKS_PER_PART", 20)
    assert {tuple(r) for r in substring_dedup.drop_repeated_strings(table).drop("text").collect()} == whole


def test_repeated_queries_are_searched_once(spark):
    vectors = [(i, [math.sin(i), math.cos(i), i / 90]) for i in range(90)] + [(20, [math.sin(20), math.cos(20), 20 / 90])] * 3
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found = vector_search.top_products(table, F.col("vec_id") == 20, 6).orderBy("rank").collect()
    assert [r.rank for r in found] == [1, 2, 3, 4, 5, 6] and len({r.vec_id for r in found}) == 6
    empty_ones = spark.createDataFrame([(i, []) for i in range(3)], "vec_id long, embedding array<double>")
    assert vector_search.top_products(empty_ones, F.col("vec_id") == 0, 6).count() == 2


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.normal(0, 0.2, (300, 8)))]
    vectors += [(i, [0.5] * 8) for i in range(300, 340)]  # ties
    odd = [(400, None), (420, [None] * 8), (440, [math.nan] * 8), (460, [math.inf] * 8), (None, [0.1] * 8)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    got = {tuple(r) for r in vector_search.top_products(table, F.col("vec_id") % 20 == 0, 5).collect()}
    whole = {i: [math.floor(64 * c) for c in v] for i, v in [*vectors, (10**6, [0.1] * 8)]}
    for q in range(0, 340, 20):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        expected = {(q, k + 1, None if i == 10**6 else i, -s) for k, (s, i) in enumerate(scores)}
        assert {r for r in got if r[0] == q} == expected
    assert vector_search.top_products(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_toxicity_learns_words_it_is_shown(spark, docs, empty):
    # Insults made up for this test.
    bad = lambda k: prose(k, 60) + (" you zorgblatt" if k % 2 else "")
    known = spark.createDataFrame([(k, bad(k)) for k in range(200)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(150)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.train(known, labels)
    scored = toxicity.score_documents(known, model).filter("doc_id >= 150").collect()
    assert all((r.toxicity >= toxicity.THRESHOLD) == (r.doc_id % 2 == 1) for r in scored)
    assert toxicity.score_documents(docs, model).filter(F.col("toxicity") < toxicity.THRESHOLD).count() == docs.count()
    assert toxicity.score_documents(empty, toxicity.train(empty, labels)).count() == 0


def test_bpe_equals_the_tokenizers_library(docs, empty):
    tokenizers = pytest.importorskip("tokenizers")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(file)
    rows = bpe.encode_documents(docs, file).collect()
    want = collections.Counter((i, tuple(library.encode(t or "", add_special_tokens=False).ids)) for i, t in texts())
    assert collections.Counter((r.doc_id, tuple(r.ids)) for r in rows) == want
    with open(file, encoding="utf-8") as f:
        model = bpe.WordBpe(f.read())
    for text in ("It's <|endoftext|> ΣΑΣ\x1c1 2", "a b́é", "x" * 500):
        ids = library.encode(text, add_special_tokens=False).ids
        assert model.encode(text) == ids
        assert model.decode(ids) == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_documents(empty, file).count() == 0
