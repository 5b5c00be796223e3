"""WARC round trips and vector links, against plain Python."""

import hashlib

import numpy as np

from emporia.llm import vectors, warc
from emporia.llm.grouping import connected_components


def test_archives_give_back_every_page(spark, tmp_path):
    long = "<p>long</p>\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 40
    pages = [(1, "http://a.example/x y", long), (2, None, long), (7, "http://a.example/", long), (3, "u", "short"), (4, "u", "short"),
             (5, "u", None), (6, "u", "é\n" * 3), (8, "u", "once" * 300)]
    out = str(tmp_path / "warc")
    warc.write_archives(spark.createDataFrame([(*p, "clash") for p in pages], "page_id int, url string, html string, record_id string"), out)
    found = {r.page_id: r for r in warc.captures(warc.read_records(spark, out)).collect()}
    for page, _, html in pages:
        data, response = (html or "").encode(), found[page].response
        assert (response.payload_bytes, response.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        repeats = page in (1, 2)
        assert (response.record_type, response.refers_to) == (("revisit", 7) if repeats else ("response", None))
        assert bytes(response.payload) == (b"" if repeats else data)
        assert found[page].request.content.startswith(b"GET ")
    assert len(found) == len(pages)


def test_archives_of_an_empty_table(spark, tmp_path):
    out = str(tmp_path / "warc")
    warc.write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), out)
    assert warc.captures(warc.read_records(spark, out)).count() == 0


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((30, 16))
    rows = [(n, (centres[n % 30] + rng.standard_normal(16) * 0.05).tolist(), n % 3 % 2) for n in range(240)]
    rows += [(900 + n, rows[0][1], 0) for n in range(5)]
    odd = [(950, None, 0), (951, [0.0] * 16, 0), (952, rows[0][1], None), (953, [float("nan")] * 16, 0), (954, [None] * 16, 0),
           (955, [], 0), (956, [1.0, 2.0], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, label int")
    found = {r.vec_id: r for r in vectors.near_vectors(table, chunk=4).collect()}
    matrix = np.array([r[1] for r in rows], np.float32).astype(float)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    close = (matrix @ matrix.T >= vectors.COSINE) & (labels[:, None] == labels)
    np.fill_diagonal(close, False)
    assert [found[r[0]].n_links for r in rows] == close.sum(1).tolist()
    assert all((found[r[0]].n_links, found[r[0]].component_id, found[r[0]].kept) == (0, r[0], True) for r in odd)
    assert all(found[rows[a][0]].component_id == found[rows[b][0]].component_id for a, b in zip(*np.nonzero(close)))


def test_components_of_chains_hubs_and_cycles(spark):
    links = [(n, n + 1) for n in range(100, 140)] + [(500, n) for n in range(501, 560)] + [(7, 9), (9, 8), (8, 7), (3, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**{n: 100 for n in range(100, 141)}, **{n: 500 for n in range(500, 560)}, 7: 7, 8: 7, 9: 7}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0
