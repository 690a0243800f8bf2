"""The table-level jobs over a small folder of tables.

All addresses and numbers here are made up for the tests.
"""

import hashlib

from citeweave.llm import jobs


def test_personal_data_counts_and_digests(spark, tmp_path):
    card = "4111 1111 1111 1111"
    texts = {1: f"mail ann@mail.example.org or +44 20 7946 0958, card {card}", 2: None, 3: "",
             4: "é😀 host 10.0.0.7 and 999.1.1.1", 5: "bo@example.com, cy@example.com"}
    filler = [(k, f"note {k}: write to person{k}@example.com or call +1 604 555 {1000 + k}") for k in range(100, 200)]
    spark.createDataFrame([*texts.items(), *filler], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    want = {1: ([1, 0, 1, 1], [("email", "ann@mail.example.org"), ("card", card), ("phone", "+44 20 7946 0958")]),
            2: ([0] * 4, []), 3: ([0] * 4, []), 4: ([0, 1, 0, 0], [("ip", "10.0.0.7")]),
            5: ([2, 0, 0, 0], [("email", "bo@example.com"), ("email", "cy@example.com")])}
    rows = {r.doc_id: r for r in jobs.document_personal_data(spark, str(tmp_path)).collect()}
    assert len(rows) == 105
    for doc_id, (counts, found) in want.items():
        text, row = texts[doc_id] or "", rows[doc_id]
        spans = [f"{kind}:{text.index(part)}:{text.index(part) + len(part)}" for kind, part in found]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        all_spans = row.spans.split(",") if row.spans else []
        assert set(spans) <= set(all_spans)
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [
            sum(s.startswith(kind + ":") for s in all_spans) for kind in ("email", "ip", "card", "phone")]
        assert all(n >= least for n, least in zip([row.n_email, row.n_ip, row.n_card, row.n_phone], counts, strict=True))
