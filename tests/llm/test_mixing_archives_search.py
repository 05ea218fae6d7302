import base64
import gzip
import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from dayline.llm.metric_tree import nearest_by_product, whole_vectors
from dayline.llm.source_mix import mix_sources, schedule, whole_parts
from dayline.llm.warc import archive_pages, archived_records, normalise_archives, read_records, records, split_members, warc_record


@pytest.mark.parametrize("weights", [[1], [2, 1], [1, 1], [5, 3, 2], [0.9, 0.05, 0.05], [1] * 7 + [40], [1e-9, 1], [31, 17, 11, 5, 3],
                                     [random.Random(4).randint(1, 900) for _ in range(40)]])
def test_schedule_stays_within_a_block_of_the_exact_weights(weights):
    parts = whole_parts(weights)
    plan = schedule(parts)
    assert [slot for *_, slot in plan] == list(range(sum(parts)))
    had, share = np.zeros(len(weights)), np.array(weights) / sum(weights)
    for n in range(30_000):
        source, block, _ = plan[n % len(plan)]
        assert block == had[source] % parts[source]
        had[source] += 1
        assert np.abs(had - share * (n + 1)).max() < 1


def test_weights_become_whole_parts():
    assert whole_parts([2, 1]) == [2, 1] and whole_parts([0.1, 0.25]) == [2, 5] and whole_parts([300]) == [1]
    assert whole_parts([1e-9, 1], 1000) == [1, 1000] and sum(whole_parts([2 ** 0.5, 3 ** 0.5], 1000)) == 1000


def test_mixture_does_not_drift(documents):
    docs = documents([""] * 900, source=["a"] * 600 + ["b"] * 299 + ["rare"])
    rows = mix_sources(docs, {"a": 2, "b": 1, "rare": 0.001}, block_rows=1).collect()
    had = Counter()
    for n, row in enumerate(rows[:880], 1):
        had[row.source] += 1
        assert abs(had["a"] - n * 2 / 3.001) < 1 and abs(had["b"] - n / 3.001) < 1


def test_mix_keeps_every_row(documents):
    sources = ["big"] * 700 + ["small"] * 90 + [None] * 10
    docs = documents([str(i) for i in range(800)], source=sources)
    rows = mix_sources(docs.union(docs.limit(5)), {"big": 3, "small": 1}, block_rows=4).collect()
    assert Counter(r.doc_id for r in rows) == Counter([*range(800), *range(5)])
    assert [(r.slot, r.place) for r in rows] == sorted({(r.slot, r.place) for r in rows})
    assert all(len({r.source for r in rows if r.slot == s}) == 1 for s in range(10))
    assert mix_sources(docs.limit(0)).count() == 0


def test_members_can_be_read_alone():
    made = [warc_record(i, f"http://a/{i}", bytes([65 + i]) * i * 1000 + b"\r\n\r\n", i * 1000 + 4, "00" * 20, None) for i in range(9)]
    for archive in (gzip.compress(b"".join(made)), b"".join(map(gzip.compress, made))):
        assert list(records(archive)) == made
        content, index = split_members(archive)
        assert [gzip.decompress(content[a:a + n]) for a, n in index] == made
        assert zlib.decompressobj(31).decompress(content) == made[0]
    with pytest.raises(ValueError, match="ends within a record"):
        list(records(gzip.compress(made[3][:-9])))
    assert list(records(b"")) == []


def test_records_come_back_from_archives(spark):
    html = {1: "<p>é</p>", 2: None, 3: "", 4: "<p>é</p>", 5: "x" * 300_000, 6: "<p>é</p>", 7: "WARC-Type: revisit\r\n\r\n"}
    pages = spark.createDataFrame([(i, None if i == 5 else f"http://a/{i} b", h, "extra") for i, h in html.items()], "page_id long, url string, html string, digest string")
    got = {r.page_id: r for r in archived_records(pages).collect()}
    for i, h in html.items():
        data = (h or "").encode()
        last = max(j for j, other in html.items() if (other or "") == (h or ""))
        assert got[i].payload_bytes == len(data)
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if i == last else ("revisit", last))
    assert archive_pages(pages.limit(0)).count() == 0


@pytest.mark.parametrize("kept", [b"<p>hullo</p>", b"<p>hello</p"])
def test_damaged_payloads_are_an_error(spark, kept):
    # made up for the test: the headers describe another text than the record holds
    page = b"<p>hello</p>"
    record = warc_record(1, "http://a/1", kept, len(page), hashlib.sha1(page).hexdigest(), None)
    archives = normalise_archives(spark.createDataFrame([(gzip.compress(record),)], "content binary"))
    with pytest.raises(Exception, match="payload of <urn:page:1> is damaged"):
        read_records(archives).collect()


def test_search_equals_all_products(spark):
    rng = np.random.default_rng(6)
    rows = [(i, (rng.normal(0, 0.1, 8) + (i % 5)).tolist()) for i in range(700)] + [(700 + i, [0.5] * 8) for i in range(300)]
    odd = [(2000, None), (2001, [None] * 8), (2002, [float("nan")] * 8), (2003, [float("inf")] * 8), (2004, [1.0]), (None, [1.0] * 8)]
    vectors = whole_vectors(spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<float>"))
    got = sorted(map(tuple, nearest_by_product(vectors, vectors.where("vec_id % 20 = 0"), 20, shard_rows=300, block_rows=20).collect()))
    ids = np.array([r[0] for r in rows])
    whole = np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * 64).astype(int)
    want = []
    for q in ids[ids % 20 == 0]:
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:20]
        want += [(int(q), n + 1, int(ids[i]), int(scores[i])) for n, i in enumerate(best)]
    assert got == want
    assert nearest_by_product(vectors.limit(0), vectors.limit(0)).count() == 0


def test_queries_of_a_search_do_not_pass_through_the_driver(spark):
    vectors = whole_vectors(spark.createDataFrame([(i, [i / 100, 1.0]) for i in range(200)], "vec_id long, embedding array<float>"))
    found = nearest_by_product(vectors, vectors, 3, shard_rows=50, block_rows=20)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == 600


def test_pipeline_stages_keep_the_columns(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, sf0001)
        assert left.columns == docs.columns
    done = corpus_pipeline.run(spark, sf0001)
    assert done.where("size(ids) > 1").count() > 100
    mixed = mix_sources(docs.join(done, "doc_id", "left_semi"))
    assert [r.doc_id for r in done.orderBy("slot", "place").collect()] == [r.doc_id for r in mixed.collect()]
